-- Every comment line with its fields and status.
WITH split AS (
    SELECT *, '("(?:[^"]|"")*"|[^",\r\n]*)' AS field,
           '^' || field || repeat(',' || field, 4) || '\z' AS record,
           regexp_matches(line_text, record) AS is_record,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN [
               regexp_extract(line_text, record, 1), regexp_extract(line_text, record, 2),
               regexp_extract(line_text, record, 3), regexp_extract(line_text, record, 4),
               regexp_extract(line_text, record, 5)]] AS fields
    FROM comment_lines
)
SELECT line_id, file_name, fields[1] AS comment_id, try_cast(fields[2] AS BIGINT) AS time_ms,
       fields[3] AS user_name, fields[4] AS topic, fields[5] AS acronym,
       CASE WHEN NOT is_record THEN 'bad_shape'
            WHEN regexp_full_match(fields[2], '[0-9]+') AND time_ms < 253402300800000 THEN 'ok'
            ELSE 'bad_time' END AS status
FROM split
