SELECT *,
       sum(installs - uninstalls) OVER (
           PARTITION BY store_name, app_id ORDER BY hour_start
       )::BIGINT AS net_total
FROM (
    SELECT store_name, app_id, date_trunc('hour', event_time) AS hour_start,
           count(*) FILTER (event_type = 'install') AS installs,
           count(*) FILTER (event_type = 'uninstall') AS uninstalls
    FROM ${complete_events}
    WHERE event_type IN ('install', 'uninstall')
    GROUP BY ALL
)
