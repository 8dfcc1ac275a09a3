SELECT acronym, hour_of_day, coalesce(n, 0) AS mentions, coalesce(n, 0) / total AS mention_share
FROM (
    SELECT acronym, total, unnest(range(24))::INT AS hour_of_day
    FROM (SELECT acronym, count(*) AS total FROM ${mentions} GROUP BY ALL)
)
LEFT JOIN (SELECT acronym, hour_of_day, count(*) AS n FROM ${mentions} GROUP BY ALL)
    USING (acronym, hour_of_day)
