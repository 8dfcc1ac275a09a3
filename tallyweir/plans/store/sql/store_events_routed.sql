SELECT seq, if(event_type = 'error', 'error', 'main') AS route,
       event_id, store_name, app_id, event_type, event_time
FROM ${complete_events}
WHERE event_type != 'page_view'
