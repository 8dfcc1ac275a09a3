SELECT 'errors' AS kind, store_name, epoch(window_start)::BIGINT AS tick,
       store_name || ' ' || errors AS message
FROM ${arrival_errors}
UNION ALL
SELECT 'top3', store_name, fire_no,
       store_name || ' ' || chr(10) || 'List('
           || string_agg('(' || app_id || event_type || ',' || total || ')', ', ' ORDER BY place)
           || ')'
FROM ${store_top_three_on_fire}
GROUP BY store_name, fire_no
