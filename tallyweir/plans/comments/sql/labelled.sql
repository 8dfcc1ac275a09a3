-- The rows of a relation `comments` that have a usable time, with their date and both labels.
SELECT *, posted::DATE AS comment_date, hour(posted)::INT AS hour_of_day,
       CASE WHEN hour_of_day < 4 THEN 1 WHEN hour_of_day < 12 THEN 2
            WHEN hour_of_day < 17 THEN 3 ELSE 4 END AS part_no,
       ['night', 'morning', 'day', 'evening'][part_no] AS day_part,
       CASE WHEN strftime(posted, '%I:%M') BETWEEN '04:01' AND '11:59' THEN 'morning'
            WHEN strftime(posted, '%I:%M') BETWEEN '12:01' AND '12:59' THEN 'day'
            ELSE 'night' END AS day_part_as_coded
FROM (
    SELECT coalesce(comment_id, '') AS comment_id, time_ms, coalesce(user_name, '') AS user_name,
           coalesce(topic, '') AS topic, coalesce(acronym, '') AS acronym,
           epoch_ms(time_ms) AS posted
    FROM comments
    WHERE time_ms >= 0 AND time_ms < 253402300800000
)
