WITH events AS (
    SELECT
        id,
        doc ->> 'baseEntityId' AS entity_id,
        doc ->> 'eventType' AS event_type,
        CASE WHEN regexp_full_match(doc ->> 'eventDate', '\d{4}-\d\d-\d\dT.*(Z|[-+]\d\d:\d\d)')
            THEN timezone('UTC', TRY_CAST(doc ->> 'eventDate' AS TIMESTAMPTZ)) END AS event_time
    FROM (SELECT *, TRY_CAST(json AS JSON) AS doc FROM event_docs WHERE date_deleted IS NULL)
)
SELECT
    id,
    entity_id,
    row_number() OVER in_time AS seq_no,
    event_type,
    event_time,
    lag(event_type) OVER in_time AS previous_type,
    date_sub('millisecond', lag(event_time) OVER in_time, event_time) AS gap_ms
FROM events
WHERE entity_id IS NOT NULL AND event_time IS NOT NULL
WINDOW in_time AS (PARTITION BY entity_id ORDER BY event_time, id)
