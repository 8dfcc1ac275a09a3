SELECT comment_date, acronym,
       count(*) FILTER (NOT is_purged) AS mentions,
       count(*) FILTER (NOT is_purged AND topic = 'Hardware') AS hardware_mentions,
       count(*) FILTER (is_purged) AS purged_mentions
FROM (SELECT *, ends_with(user_name, '_bot') AS is_purged FROM ${mentions})
GROUP BY ALL
HAVING NOT bool_and(is_purged)
