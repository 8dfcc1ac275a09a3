SELECT comment_date, acronym,
       row_number() OVER (PARTITION BY comment_date, acronym) AS running_count
FROM ${mentions}
