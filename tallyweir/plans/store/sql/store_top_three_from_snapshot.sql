FROM ${store_top_three_restart}
WHERE fire_seq >= (
    SELECT min(seq) FROM store_events
    WHERE arrival_time::DATE = (SELECT max(arrival_time)::DATE FROM store_events)
)
