SELECT store_name, app_id, event_type,
       count(*) FILTER (event_time < '2024-02-29') AS archived,
       count(*) FILTER (event_time >= '2024-02-29') AS retained,
       max(seq) AS last_seq
FROM ${complete_events}
GROUP BY ALL
