SELECT seq, app_name, first(start_time) OVER so_far AS first_time,
       sum(duration_seconds) OVER so_far::BIGINT AS running_seconds
FROM ${sessions}
WINDOW so_far AS (PARTITION BY app_name ORDER BY seq)
