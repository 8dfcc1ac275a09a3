WITH points AS (
    SELECT store_name, fire_no, seq, lag(seq) OVER in_order AS previous_seq,
           epoch_us(arrival_time) - lag(epoch_us(arrival_time)) OVER in_order AS gap_micros
    FROM ${arrival_stretches}
    WHERE fires
    WINDOW in_order AS (PARTITION BY store_name ORDER BY fire_no)
)
SELECT p.store_name, p.fire_no, count(e.seq) AS errors, count(DISTINCT e.app_id) AS error_apps,
       p.gap_micros
FROM points p
LEFT JOIN (FROM ${complete_events} WHERE event_type = 'error') e
    ON e.store_name = p.store_name AND e.seq < p.seq
    AND e.seq > coalesce(p.previous_seq, -9223372036854775808)
GROUP BY ALL
