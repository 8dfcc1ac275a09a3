SELECT store_name, event_type,
       row_number() OVER (
           PARTITION BY store_name, event_type ORDER BY count(*) DESC, app_id
       )::INT AS place,
       app_id, count(*) AS total
FROM ${complete_events}
WHERE event_type IN ('install', 'uninstall')
GROUP BY store_name, event_type, app_id
QUALIFY place <= 3
