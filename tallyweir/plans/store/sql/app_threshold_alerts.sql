WITH triggering AS (
    SELECT *, app_id AS trigger_key,
           row_number() OVER (PARTITION BY app_id ORDER BY seq) AS position
    FROM ${complete_events}
), numbered AS MATERIALIZED ${stretches},
shares AS (
    SELECT f.app_id, f.fire_no AS alert_no, f.seq AS alert_seq, f.event_type AS cause,
           e.store_name AS top_store, count(*) AS top_store_events
    FROM numbered f JOIN numbered e USING (app_id, fire_no, event_type)
    WHERE f.fires
    GROUP BY ALL
)
FROM shares
QUALIFY row_number() OVER (
    PARTITION BY app_id, alert_no ORDER BY top_store_events DESC, top_store
) = 1
