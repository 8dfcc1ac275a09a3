SELECT store_name, date_trunc('hour', arrival_window) AS hour_start,
       sum(all_types)::BIGINT AS events, sum(failed)::BIGINT AS errors,
       sum(failed) / sum(all_types) AS error_rate, max(failed) AS worst_window
FROM (
    SELECT store_name, arrival_window,
           count(*) AS all_types, count(*) FILTER (event_type = 'error') AS failed
    FROM ${complete_events}
    WHERE event_type != 'page_view'
    GROUP BY ALL
)
GROUP BY ALL
