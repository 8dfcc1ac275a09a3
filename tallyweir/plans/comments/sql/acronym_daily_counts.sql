SELECT comment_date, acronym, count(*) AS mentions FROM ${mentions} GROUP BY ALL
