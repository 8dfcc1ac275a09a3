SELECT store_name, event_type, place, app_id, total, fire_no, fire_seq
FROM ${lists_by_type}
WHERE fire_no = firings
