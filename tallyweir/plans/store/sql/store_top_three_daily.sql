WITH charts AS (
    SELECT store_name, event_time::DATE AS event_date, event_type,
           row_number() OVER (
               PARTITION BY store_name, event_date, event_type ORDER BY count(*) DESC, app_id
           )::INT AS place,
           app_id, count(*) AS total
    FROM ${complete_events}
    WHERE event_type IN ('install', 'uninstall')
    GROUP BY store_name, event_date, event_type, app_id
)
SELECT c.*, p.place AS previous_place
FROM charts c
LEFT JOIN charts p
    ON p.store_name = c.store_name AND p.event_type = c.event_type AND p.app_id = c.app_id
    AND p.event_date = c.event_date - 1
WHERE c.place <= 3
