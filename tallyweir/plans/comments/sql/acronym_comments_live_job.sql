WITH good AS MATERIALIZED (
    FROM ${parsed_comment_lines} WHERE status = 'ok'
), local AS (
    SELECT *, epoch_ms(time_ms) AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Berlin' AS posted FROM good
)
SELECT line_id, posted::DATE AS local_date, acronym,
       row_number() OVER (PARTITION BY posted::DATE, acronym ORDER BY line_id) AS running_count,
       CASE WHEN topic != 'Hardware' THEN NULL WHEN hour(posted) < 4 THEN 'night'
            WHEN hour(posted) < 12 THEN 'morning' WHEN hour(posted) < 17 THEN 'day'
            ELSE 'evening' END AS day_part,
       CASE WHEN topic != 'Hardware' THEN NULL
            WHEN strftime(posted, '%I:%M') BETWEEN '04:01' AND '11:59' THEN 'morning'
            WHEN strftime(posted, '%I:%M') BETWEEN '12:01' AND '12:59' THEN 'day'
            ELSE 'night' END AS day_part_as_coded
FROM local
WHERE year(posted) <= 9999
