WITH posts AS (
    FROM ${mentions}
    WHERE topic = 'Hardware' AND user_name != '' AND comment_id != ''
    QUALIFY row_number() OVER (PARTITION BY user_name, comment_id ORDER BY time_ms) = 1
)
SELECT user_name, count(*) AS comment_count, count(DISTINCT comment_date) AS active_days,
       first(day_part ORDER BY n DESC, part_no) AS peak_part, max(n) AS peak_comments
FROM (SELECT *, count(*) OVER (PARTITION BY user_name, day_part) AS n FROM posts)
GROUP BY ALL
