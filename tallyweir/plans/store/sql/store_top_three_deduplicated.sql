WITH store_events AS (
    FROM store_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id, store_name, app_id, event_type, event_time ORDER BY seq
    ) = 1
)
FROM ${store_top_three_on_fire}
