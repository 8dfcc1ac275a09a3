SELECT store_name, fire_no, app_id, event_type, count(*) AS added,
       sum(count(*)) OVER (
           PARTITION BY store_name, app_id, event_type ORDER BY fire_no
       )::BIGINT AS total
FROM ${arrival_stretches}
WHERE fire_no <= firings
GROUP BY store_name, fire_no, app_id, event_type
