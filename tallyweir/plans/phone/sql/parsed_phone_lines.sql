-- Every phone line with its values and status.
WITH split AS (
    SELECT *, '("(?:[^"]|"")*"|[^",\r\n]*)' AS field,
           '^' || field || repeat(',' || field, 3) || '\z' AS record,
           regexp_matches(line_text, record) AS is_record,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN [
               regexp_extract(line_text, record, 1), regexp_extract(line_text, record, 2),
               regexp_extract(line_text, record, 3), regexp_extract(line_text, record, 4)
           ]] AS fields
    FROM phone_lines
), raw_usage AS MATERIALIZED (
    SELECT line_id, file_name, is_record, fields[1] AS app_name, fields[2] AS usage_date,
           fields[3] AS usage_time, fields[4] AS duration
    FROM split
)
SELECT * REPLACE (if(is_record, status, 'bad_shape') AS status) FROM ${typed_usage}
