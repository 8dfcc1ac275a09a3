WITH spellings AS (
    SELECT 'store_name' AS field, store_name AS spelling, count(*) AS events
    FROM ${complete_events} GROUP BY store_name
    UNION ALL
    SELECT 'event_type', event_type, count(*) FROM ${complete_events} GROUP BY event_type
)
SELECT *, first(spelling) OVER alike AS usual_spelling, first(events) OVER alike AS usual_events
FROM spellings
WINDOW alike AS (PARTITION BY field, lower(trim(spelling, ' ')) ORDER BY events DESC, spelling)
QUALIFY spelling != usual_spelling
