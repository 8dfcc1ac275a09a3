SELECT store_name, app_id,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'install') AS installs,
       count(*) FILTER (event_type = 'uninstall') AS uninstalls,
       count(*) FILTER (event_type = 'error') AS errors,
       count(*) FILTER (event_type NOT IN ('page_view', 'install', 'uninstall', 'error'))
           AS other_events,
       installs / nullif(page_views, 0) AS install_rate,
       uninstalls / nullif(installs, 0) AS uninstall_rate
FROM ${complete_events}
GROUP BY store_name, app_id
