WITH numbered AS MATERIALIZED (
    SELECT topic, time_ms, acronym,
           row_number() OVER (PARTITION BY topic ORDER BY time_ms, acronym) AS position
    FROM ${mentions}
), standings AS (
    SELECT f.topic, f.position // 100 AS fire_no, f.time_ms AS fire_time_ms,
           m.acronym, count(*) AS mentions
    FROM numbered f JOIN numbered m ON m.topic = f.topic AND m.position <= f.position
    WHERE f.position % 100 = 0
    GROUP BY ALL
)
SELECT topic, fire_no,
       row_number() OVER (
           PARTITION BY topic, fire_no ORDER BY mentions DESC, acronym
       )::INT AS place,
       fire_time_ms, acronym, mentions
FROM standings
QUALIFY place <= 3
