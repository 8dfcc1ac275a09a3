SELECT comment_date, acronym, count(*) AS mentions, max(time_ms) AS last_time_ms
FROM ${mentions}
GROUP BY ALL
