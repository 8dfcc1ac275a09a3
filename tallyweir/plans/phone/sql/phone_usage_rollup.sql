SELECT ['app_day', 'app', 'day', 'all'][grouping(app_name, start_date) + 1] AS grain,
       app_name, start_date, count(*) AS sessions, sum(duration_seconds)::BIGINT AS total_seconds,
       avg(duration_seconds) AS mean_seconds
FROM ${sessions}
GROUP BY CUBE (app_name, start_date)
HAVING count(*) > 0
