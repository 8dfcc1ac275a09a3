SELECT feed, file_name, count(*) AS line_count,
       count(*) FILTER (status NOT IN ('ok', 'screen')) AS bad_lines,
       min(line_id) FILTER (status NOT IN ('ok', 'screen')) AS first_bad_line,
       if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM (
    SELECT 'comments' AS feed, file_name, line_id, status FROM ${parsed_comment_lines}
    UNION ALL
    SELECT 'phone', file_name, line_id, status FROM ${parsed_phone_lines}
)
GROUP BY feed, file_name
