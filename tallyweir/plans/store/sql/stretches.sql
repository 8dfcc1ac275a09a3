-- The threshold trigger over a relation `triggering` with `trigger_key` and `position`, a number
-- from 1 within each key. It follows the chain from one firing to the next.
WITH RECURSIVE counted AS MATERIALIZED (
    SELECT trigger_key, position, event_type,
           count(*) FILTER (event_type = 'install') OVER so_far AS installs,
           count(*) FILTER (event_type = 'uninstall') OVER so_far AS uninstalls
    FROM triggering
    WINDOW so_far AS (PARTITION BY trigger_key ORDER BY position)
    UNION ALL
    SELECT DISTINCT trigger_key, 0, NULL, 0, 0 FROM triggering
), links AS MATERIALIZED (
    SELECT here.trigger_key, here.position, least(i.position, u.position) AS next_position
    FROM counted here
    LEFT JOIN (FROM counted WHERE event_type = 'install') i
        ON i.trigger_key = here.trigger_key AND i.installs = here.installs + 100
    LEFT JOIN (FROM counted WHERE event_type = 'uninstall') u
        ON u.trigger_key = here.trigger_key AND u.uninstalls = here.uninstalls + 50
), chain AS (
    SELECT trigger_key, position, 0::BIGINT AS fired FROM links WHERE position = 0
    UNION ALL
    SELECT trigger_key, next_position, fired + 1
    FROM chain JOIN links USING (trigger_key, position)
    WHERE next_position IS NOT NULL
)
SELECT t.*, c.fired + 1 AS fire_no, c.firings, coalesce(t.position = c.ends_at, false) AS fires
FROM triggering t
ASOF JOIN (
    SELECT *,
           max(fired) OVER (PARTITION BY trigger_key) AS firings,
           lead(position) OVER (PARTITION BY trigger_key ORDER BY position) AS ends_at
    FROM chain
) c ON c.trigger_key = t.trigger_key AND t.position > c.position
