WITH raw_usage AS (FROM phone_usage)
SELECT app_name, count(*) AS row_count,
       count(*) - count(start_date) AS bad_dates,
       count(start_date) FILTER (regexp_matches(usage_date, '^\d\d\D')) AS day_first_dates,
       count(*) - count(start_second) AS bad_times,
       count(*) - count(duration_seconds) AS bad_durations,
       count(*) FILTER (status != 'ok') AS bad_rows,
       min(seq) FILTER (status != 'ok') AS first_bad_seq
FROM ${typed_usage}
WHERE status != 'screen'
GROUP BY app_name
