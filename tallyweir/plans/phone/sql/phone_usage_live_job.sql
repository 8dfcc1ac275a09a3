FROM ${phone_usage_job} WHERE kind != 'total'
UNION ALL
SELECT 'running', app_name, first(start_time) OVER so_far, line_id,
       (sum(duration_seconds) OVER so_far)::BIGINT
FROM ${parsed_phone_lines}
WHERE status = 'ok'
WINDOW so_far AS (PARTITION BY app_name ORDER BY line_id)
