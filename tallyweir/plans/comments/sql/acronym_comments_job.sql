WITH comments AS MATERIALIZED (FROM ${parsed_comment_lines} WHERE status = 'ok'),
mentioned AS ${labelled}
SELECT 'acronym' AS kind, comment_date, acronym AS group_name, count(*) AS total
FROM mentioned GROUP BY comment_date, acronym
UNION ALL
SELECT 'day_part', NULL, day_part, count(*)
FROM mentioned WHERE topic = 'Hardware' GROUP BY day_part
UNION ALL
SELECT 'day_part_as_coded', NULL, day_part_as_coded, count(*)
FROM mentioned WHERE topic = 'Hardware' GROUP BY day_part_as_coded
