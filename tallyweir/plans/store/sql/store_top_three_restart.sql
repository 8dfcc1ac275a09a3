WITH numbered AS MATERIALIZED ${arrival_stretches}
SELECT store_name, fire_no,
       row_number() OVER (
           PARTITION BY store_name, fire_no ORDER BY total DESC, app_id, event_type
       )::INT AS place,
       fire_seq, app_id, event_type, total
FROM ${standings}
QUALIFY place <= 3
