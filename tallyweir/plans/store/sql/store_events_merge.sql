SELECT min(seq) AS first_seq, event_id, store_name, app_id, event_type, event_time,
       arg_min(arrival_time, seq) AS first_arrival, count(*) AS deliveries
FROM ${complete_events}
GROUP BY ALL
