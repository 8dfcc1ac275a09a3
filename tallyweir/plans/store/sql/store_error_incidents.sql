WITH windows AS (
    SELECT store_name, app_id, event_window, count(*) AS failed,
           epoch(event_window) - 10 * row_number() OVER (
               PARTITION BY store_name, app_id ORDER BY event_window
           ) AS run
    FROM ${complete_events}
    WHERE event_type = 'error'
    GROUP BY store_name, app_id, event_window
)
SELECT store_name, app_id, min(event_window) AS start_time,
       max(event_window) + INTERVAL 10 SECOND AS end_time,
       sum(failed)::BIGINT AS errors, max(failed) AS peak_errors
FROM windows
GROUP BY store_name, app_id, run
HAVING count(*) >= 2
