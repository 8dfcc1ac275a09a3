SELECT seq, app_name, usage_date, usage_time, duration
FROM ${sessions}
WHERE duration_seconds BETWEEN 1800 AND 3600
