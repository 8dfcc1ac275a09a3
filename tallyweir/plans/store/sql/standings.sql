-- Every counter's total at every firing, by brute force, over a relation `numbered` of stretches.
SELECT f.store_name, f.fire_no, f.seq AS fire_seq, f.event_time AS fire_time, f.firings,
       e.app_id, e.event_type, count(*) AS total
FROM numbered f
JOIN numbered e ON e.store_name = f.store_name AND e.fire_no <= f.fire_no
WHERE f.fires
GROUP BY ALL
