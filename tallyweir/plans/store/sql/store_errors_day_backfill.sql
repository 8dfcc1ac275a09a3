SELECT store_name, event_time::DATE AS event_date, count(*) AS errors,
       count(*) FILTER (arrival_time::DATE > event_time::DATE) AS late_errors,
       count(DISTINCT event_window) AS error_windows,
       max(arrival_time::DATE) AS last_arrival_date
FROM ${complete_events}
WHERE event_type = 'error'
GROUP BY ALL
