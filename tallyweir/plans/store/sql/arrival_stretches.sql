-- Each store's counted events in order of arrival, with the refresh that each belongs to.
WITH triggering AS (
    SELECT *, store_name AS trigger_key,
           row_number() OVER (PARTITION BY store_name ORDER BY seq) AS position
    FROM ${complete_events}
    WHERE event_type NOT IN ('page_view', 'error')
)
FROM ${stretches}
