SELECT app_name, sum(duration_seconds)::BIGINT AS total_seconds,
       count(*) FILTER (duration_seconds < 1800) AS short_sessions,
       count(*) FILTER (duration_seconds BETWEEN 1800 AND 3600) AS band_sessions,
       count(*) FILTER (duration_seconds > 3600) AS long_sessions,
       first(hour_start ORDER BY n DESC, hour_start) AS peak_hour, max(n) AS peak_sessions
FROM (SELECT *, count(*) OVER (PARTITION BY app_name, hour_start) AS n FROM ${sessions})
GROUP BY ALL
