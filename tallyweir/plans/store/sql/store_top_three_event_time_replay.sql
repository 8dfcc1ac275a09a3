WITH triggering AS (
    SELECT *, store_name AS trigger_key,
           row_number() OVER (PARTITION BY store_name ORDER BY event_time, seq) AS position
    FROM ${complete_events}
    WHERE event_type NOT IN ('page_view', 'error')
), numbered AS MATERIALIZED ${stretches}
SELECT store_name, fire_no,
       row_number() OVER (
           PARTITION BY store_name, fire_no ORDER BY total DESC, app_id, event_type
       )::INT AS place,
       fire_time, app_id, event_type, total
FROM ${standings}
QUALIFY place <= 3
