-- Errors per store and ten seconds of arrival.
SELECT store_name, arrival_window AS window_start, count(*) AS errors
FROM ${complete_events}
WHERE event_type = 'error'
GROUP BY ALL
