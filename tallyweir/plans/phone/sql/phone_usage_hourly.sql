SELECT app_name, hour_start, hour_start + INTERVAL 1 HOUR AS hour_end, count(*) AS sessions
FROM ${sessions}
GROUP BY ALL
