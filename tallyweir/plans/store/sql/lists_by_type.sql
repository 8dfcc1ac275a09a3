-- The install list and the uninstall list of every refresh.
WITH numbered AS MATERIALIZED ${arrival_stretches}
SELECT *,
       row_number() OVER (
           PARTITION BY store_name, fire_no, event_type ORDER BY total DESC, app_id
       )::INT AS place
FROM ${standings}
WHERE event_type IN ('install', 'uninstall')
QUALIFY place <= 3
