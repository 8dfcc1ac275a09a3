WITH daily AS ${acronym_daily_counts},
points AS (
    SELECT acronym, unnest((SELECT list(DISTINCT comment_date) FROM daily)) AS comment_date
    FROM (SELECT acronym FROM daily GROUP BY acronym ORDER BY sum(mentions) DESC, acronym LIMIT 10)
)
SELECT p.acronym, p.comment_date,
       sum(if(d.comment_date = p.comment_date, d.mentions, 0))::BIGINT AS mentions,
       sum(if(p.comment_date - d.comment_date BETWEEN 0 AND 6, d.mentions, 0)) / 7 AS mean_7d,
       sum(if(d.comment_date <= p.comment_date, d.mentions, 0))::BIGINT AS running_total
FROM points p JOIN daily d USING (acronym)
GROUP BY ALL
