SELECT topic,
       count(*) FILTER (day_part = 'night') AS night_mentions,
       count(*) FILTER (day_part = 'morning') AS morning_mentions,
       count(*) FILTER (day_part = 'day') AS day_mentions,
       count(*) FILTER (day_part = 'evening') AS evening_mentions,
       first(day_part ORDER BY n DESC, part_no) AS peak_part
FROM (SELECT *, count(*) OVER (PARTITION BY topic, day_part) AS n FROM ${mentions})
GROUP BY ALL
