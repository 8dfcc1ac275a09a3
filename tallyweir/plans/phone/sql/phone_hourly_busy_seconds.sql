WITH spans AS (
    SELECT app_name, epoch(hour_start)::BIGINT AS first_hour, epoch(start_time)::BIGINT AS opens,
           opens + duration_seconds AS closes
    FROM ${sessions}
    WHERE duration_seconds > 0
)
SELECT app_name, to_timestamp(hour) AS hour_start,
       sum(least(closes, hour + 3600) - greatest(opens, hour))::BIGINT AS busy_seconds,
       count(*) AS open_sessions
FROM (SELECT *, unnest(range(first_hour, closes, 3600)) AS hour FROM spans)
GROUP BY ALL
