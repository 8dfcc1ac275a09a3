SELECT store_name, fire_no, event_type, place, app_id, total FROM ${lists_by_type}
