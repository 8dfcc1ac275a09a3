-- Each session with the seconds by which the latest earlier start had passed the end of its hour.
SELECT *, epoch(max(start_time) OVER earlier) - epoch(hour_start) - 3600 AS overdue
FROM ${sessions}
WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
