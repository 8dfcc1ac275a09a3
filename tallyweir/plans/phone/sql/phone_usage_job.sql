WITH loaded AS MATERIALIZED (
    SELECT *, epoch(max(start_time) OVER earlier) - epoch(hour_start) - 3600 AS overdue
    FROM ${parsed_phone_lines}
    WHERE status = 'ok'
    WINDOW earlier AS (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT 'hourly' AS kind, app_name, hour_start AS start_time, NULL::BIGINT AS line_id,
       count(*) AS amount
FROM loaded WHERE coalesce(overdue, 0) < 1 GROUP BY app_name, hour_start
UNION ALL
SELECT 'total', app_name, arg_min(start_time, line_id), NULL, sum(duration_seconds)::BIGINT
FROM loaded GROUP BY app_name
UNION ALL
SELECT 'band', app_name, start_time, line_id, duration_seconds
FROM loaded WHERE duration_seconds BETWEEN 1800 AND 3600
