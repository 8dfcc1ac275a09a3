SELECT app_name, arg_min(start_time, seq) AS first_time,
       sum(duration_seconds)::BIGINT AS total_seconds
FROM ${sessions}
GROUP BY ALL
