SELECT arrival_window AS window_start,
       count(*) FILTER (store_name = 'ZorvaStore') AS store_errors, count(*) AS all_errors
FROM ${complete_events}
WHERE event_type = 'error'
GROUP BY ALL
