SELECT local_time::DATE AS local_date,
       CASE WHEN hour(local_time) < 4 THEN 'night' WHEN hour(local_time) < 12 THEN 'morning'
            WHEN hour(local_time) < 17 THEN 'day' ELSE 'evening' END AS day_part,
       acronym, count(*) AS mentions, count(*) FILTER (topic = 'Hardware') AS hardware_mentions
FROM (
    SELECT acronym, topic, posted AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin' AS local_time
    FROM ${mentions}
)
GROUP BY ALL
