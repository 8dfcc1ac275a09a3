SELECT 'top3' AS kind, store_name, NULL::TIMESTAMPTZ AS window_start,
       fire_no, place, app_id, event_type, total
FROM ${store_top_three_on_fire}
UNION ALL
SELECT 'errors', store_name, window_start, NULL, NULL, NULL, NULL, errors
FROM ${arrival_errors}
