WITH parsed AS MATERIALIZED ${parsed_phone_lines}
SELECT line_id, status, app_name, start_time, duration_seconds FROM parsed WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM parsed WHERE status != 'ok'
