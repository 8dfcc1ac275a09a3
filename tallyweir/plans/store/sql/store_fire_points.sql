SELECT store_name, fire_no,
       max(seq) FILTER (fires) AS fire_seq,
       max(event_time) FILTER (fires) AS fire_time,
       max(event_type) FILTER (fires) AS cause,
       count(*) FILTER (event_type = 'install') AS installs,
       count(*) FILTER (event_type = 'uninstall') AS uninstalls,
       count(*) AS buffered
FROM ${arrival_stretches}
WHERE fire_no <= firings
GROUP BY ALL
