SELECT w.store_name, w.window_start, w.errors,
       coalesce(sum(p.errors), 0)::BIGINT AS previous_errors
FROM ${arrival_errors} w
LEFT JOIN ${arrival_errors} p
    ON p.store_name = w.store_name AND p.window_start < w.window_start
    AND p.window_start >= w.window_start - INTERVAL 300 SECOND
WHERE w.errors >= 3
GROUP BY w.store_name, w.window_start, w.errors
HAVING 10 * w.errors > previous_errors
