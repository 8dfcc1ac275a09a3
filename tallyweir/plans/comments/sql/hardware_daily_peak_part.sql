SELECT comment_date, first(day_part ORDER BY n DESC, part_no) AS peak_part,
       max(n) AS peak_mentions, sum(n)::BIGINT AS mentions
FROM (
    SELECT comment_date, part_no, day_part, count(*) AS n
    FROM ${mentions} WHERE topic = 'Hardware' GROUP BY ALL
)
GROUP BY ALL
