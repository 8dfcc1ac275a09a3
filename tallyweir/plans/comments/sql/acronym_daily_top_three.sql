SELECT comment_date,
       row_number() OVER (PARTITION BY comment_date ORDER BY mentions DESC, acronym)::INT AS place,
       acronym, mentions, mentions / sum(mentions) OVER (PARTITION BY comment_date) AS mention_share
FROM ${acronym_daily_counts}
QUALIFY place <= 3
