SELECT window_start, store_name, coalesce(errors, 0) AS errors
FROM (SELECT DISTINCT arrival_window AS window_start FROM ${complete_events})
JOIN (SELECT store_name, min(arrival_window) AS known_from FROM ${complete_events} GROUP BY ALL)
    ON window_start >= known_from
LEFT JOIN ${arrival_errors} USING (window_start, store_name)
