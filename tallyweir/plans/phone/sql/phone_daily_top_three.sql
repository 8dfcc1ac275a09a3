SELECT start_date,
       row_number() OVER (
           PARTITION BY start_date ORDER BY total_seconds DESC, app_name
       )::INT AS place,
       app_name, total_seconds, sessions,
       total_seconds / nullif(sum(total_seconds) OVER (PARTITION BY start_date), 0) AS time_share
FROM (
    SELECT start_date, app_name, sum(duration_seconds)::BIGINT AS total_seconds,
           count(*) AS sessions
    FROM ${sessions} GROUP BY ALL
)
QUALIFY place <= 3
