-- The events that have every required field.
SELECT *,
       to_timestamp(floor(epoch_us(event_time) / 1e7) * 10) AS event_window,
       to_timestamp(floor(epoch_us(arrival_time) / 1e7) * 10) AS arrival_window
FROM store_events
WHERE store_name IS NOT NULL AND app_id IS NOT NULL
  AND event_type IS NOT NULL AND event_time IS NOT NULL
