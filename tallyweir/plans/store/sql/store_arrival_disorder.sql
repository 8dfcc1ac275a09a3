WITH lags AS (
    SELECT store_name,
           greatest(0, max(epoch_us(event_time)) OVER earlier - epoch_us(event_time)) AS lag
    FROM ${complete_events}
    WHERE event_type != 'page_view'
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT store_name, count(*) AS events,
       count(*) FILTER (lag > 0) AS out_of_order,
       count(*) FILTER (lag > 1000000) AS over_second,
       count(*) FILTER (lag > 60000000) AS over_minute,
       count(*) FILTER (lag > 3600000000) AS over_hour,
       max(lag) AS max_lag_micros
FROM lags
GROUP BY ALL
