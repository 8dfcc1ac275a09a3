SELECT day_part,
       row_number() OVER (PARTITION BY day_part ORDER BY mentions DESC, acronym)::INT AS place,
       acronym, mentions, all_mentions
FROM (
    SELECT day_part, acronym, count(*) FILTER (topic = 'Hardware') AS mentions,
           count(*) AS all_mentions
    FROM ${mentions} GROUP BY ALL
)
WHERE mentions > 0
QUALIFY place <= 3
