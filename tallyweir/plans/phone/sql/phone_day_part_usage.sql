SELECT app_name,
       CASE WHEN hour(start_time) < 4 THEN 'night' WHEN hour(start_time) < 12 THEN 'morning'
            WHEN hour(start_time) < 17 THEN 'day' ELSE 'evening' END AS day_part,
       count(*) AS sessions, sum(duration_seconds)::BIGINT AS total_seconds,
       count(*) FILTER (duration_seconds BETWEEN 1800 AND 3600) AS band_sessions
FROM ${sessions}
GROUP BY ALL
