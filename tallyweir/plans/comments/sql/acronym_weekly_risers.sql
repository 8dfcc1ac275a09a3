WITH weekly AS (
    SELECT date_trunc('week', comment_date)::DATE AS week_start, acronym, count(*) AS mentions
    FROM ${mentions}
    GROUP BY ALL
)
SELECT w.week_start,
       row_number() OVER (
           PARTITION BY w.week_start ORDER BY w.mentions - coalesce(p.mentions, 0) DESC, w.acronym
       )::INT AS place,
       w.acronym, w.mentions, coalesce(p.mentions, 0) AS previous_mentions
FROM weekly w
LEFT JOIN weekly p ON p.acronym = w.acronym AND p.week_start = w.week_start - 7
WHERE w.mentions > coalesce(p.mentions, 0)
QUALIFY place <= 3
