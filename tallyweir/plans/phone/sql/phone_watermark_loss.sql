WITH arrivals AS MATERIALIZED ${overdue_sessions}
SELECT wait_seconds, (SELECT count(*) FROM arrivals) AS sessions, count(seq) AS late_sessions,
       count(DISTINCT (app_name, hour_start)) FILTER (seq IS NOT NULL) AS affected_hours
FROM (VALUES (1), (60), (3600), (86400)) waits (wait_seconds)
LEFT JOIN arrivals ON overdue >= wait_seconds
GROUP BY wait_seconds
