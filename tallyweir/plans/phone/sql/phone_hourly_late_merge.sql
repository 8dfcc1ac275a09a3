SELECT app_name, hour_start,
       count(*) FILTER (coalesce(overdue, 0) < 1) AS on_time,
       count(*) FILTER (overdue >= 1) AS late_sessions,
       count(*) AS sessions
FROM ${overdue_sessions}
GROUP BY ALL
