SELECT store_name, event_window AS window_start,
       event_window + INTERVAL 10 SECOND AS window_end, count(*) AS errors
FROM ${complete_events}
WHERE event_type = 'error'
GROUP BY ALL
