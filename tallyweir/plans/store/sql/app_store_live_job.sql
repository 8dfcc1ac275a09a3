SELECT kind, store_name, tick AS fire_no, message, NULL::BIGINT AS errors
FROM ${store_report_lines} WHERE kind = 'top3'
UNION ALL
SELECT 'errors', store_name, NULL, NULL, count(*)
FROM ${complete_events} WHERE event_type = 'error' GROUP BY store_name
