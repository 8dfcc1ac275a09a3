WITH RECURSIVE running AS MATERIALIZED (
    SELECT app_name, seq, duration_seconds, sum(duration_seconds) OVER so_far::BIGINT AS seconds,
           row_number() OVER so_far AS position
    FROM ${sessions}
    WINDOW so_far AS (PARTITION BY app_name ORDER BY seq)
    UNION ALL
    SELECT DISTINCT app_name, NULL, 0, 0, 0 FROM ${sessions}
), links AS MATERIALIZED (
    SELECT here.app_name, here.position, there.position AS next_position, there.seq AS alert_seq,
           there.seconds - here.seconds AS total_seconds
    FROM running here
    ASOF JOIN (FROM running WHERE duration_seconds > 0) there
        ON here.app_name = there.app_name AND here.seconds + 3600 <= there.seconds
), alerts AS (
    SELECT *, 1::BIGINT AS alert_no FROM links WHERE position = 0
    UNION ALL
    SELECT l.*, alert_no + 1
    FROM alerts a JOIN links l ON l.app_name = a.app_name AND l.position = a.next_position
)
SELECT app_name, alert_no, alert_seq, total_seconds, next_position - position AS sessions
FROM alerts
