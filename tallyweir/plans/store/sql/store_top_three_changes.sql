WITH lists AS MATERIALIZED ${store_top_three_on_fire},
moves AS (
    SELECT store_name, fire_no, app_id, event_type, old_place, new_place
    FROM (SELECT store_name, fire_no, app_id, event_type, place AS new_place FROM lists)
    FULL JOIN (
        SELECT store_name, fire_no + 1 AS fire_no, app_id, event_type, place AS old_place FROM lists
    ) USING (store_name, fire_no, app_id, event_type)
)
SELECT moves.*
FROM moves SEMI JOIN lists USING (store_name, fire_no)
WHERE old_place IS DISTINCT FROM new_place
