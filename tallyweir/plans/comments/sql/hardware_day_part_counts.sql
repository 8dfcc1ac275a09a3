SELECT *, mentions / nullif(sum(mentions) OVER (), 0) AS mention_share,
       mentions > 0 AND mentions = max(mentions) OVER () AS is_peak
FROM (
    SELECT day_part, count(time_ms) AS mentions,
           count(DISTINCT nullif(comment_id, '')) AS comment_count
    FROM (VALUES ('night'), ('morning'), ('day'), ('evening')) parts (day_part)
    LEFT JOIN ${hardware_day_part_rows} USING (day_part)
    GROUP BY ALL
)
