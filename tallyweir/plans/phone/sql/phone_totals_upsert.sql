SELECT app_name, sum(duration_seconds)::BIGINT AS total_seconds, count(*) AS sessions,
       max(seq) AS last_seq
FROM ${sessions}
GROUP BY ALL
