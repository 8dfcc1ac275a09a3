-- The rows of a relation `raw_usage` with their typed values and status.
WITH cleaned AS (
    SELECT * REPLACE (coalesce(app_name, '') AS app_name),
           regexp_replace(regexp_replace(usage_date, '[^0-9]', '-', 'g'),
                          '^(\d\d)-(\d\d)-(\d{4})\z', '\3-\2-\1') AS iso_date,
           [try_cast(part AS BIGINT) FOR part IN string_split(usage_time, ':')] AS clock,
           [try_cast(part AS BIGINT) FOR part IN string_split(duration, ':')] AS span
    FROM raw_usage
)
SELECT * EXCLUDE (iso_date, clock, span),
       CASE WHEN regexp_full_match(iso_date, '\d{4}-\d\d-\d\d') AND iso_date >= '0001'
            THEN try_cast(iso_date AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(usage_time, '\d\d:\d\d:\d\d')
                 AND clock[1] < 24 AND clock[2] < 60 AND clock[3] < 60
            THEN clock[1] * 3600 + clock[2] * 60 + clock[3] END AS start_second,
       to_timestamp(epoch(start_date) + start_second) AS start_time,
       to_timestamp(epoch(start_date) + start_second // 3600 * 3600) AS hour_start,
       CASE WHEN regexp_full_match(duration, '(?s)\d{1,5}:\d{1,5}:\d{1,5}(:.*)?')
            THEN span[1] * 3600 + span[2] * 60 + span[3] END AS duration_seconds,
       CASE WHEN app_name LIKE '%Screen%' THEN 'screen'
            WHEN start_date IS NULL THEN 'bad_date'
            WHEN start_second IS NULL THEN 'bad_time'
            WHEN duration_seconds IS NULL THEN 'bad_duration'
            ELSE 'ok' END AS status
FROM cleaned
