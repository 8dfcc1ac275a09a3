SELECT line_id, status, comment_id, time_ms, user_name, topic, acronym
FROM ${parsed_comment_lines} WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM ${parsed_comment_lines} WHERE status != 'ok'
