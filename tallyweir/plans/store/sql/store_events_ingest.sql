SELECT CASE WHEN store_name IS NULL THEN 'missing_store'
            WHEN app_id IS NULL THEN 'missing_app'
            WHEN event_type IS NULL THEN 'missing_type'
            WHEN event_time IS NULL THEN 'missing_time'
            ELSE 'loaded' END AS status,
       event_time::DATE AS event_date,
       count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq
FROM store_events
GROUP BY ALL
