WITH sides AS (
    SELECT json, id AS client_id, NULL AS event_id FROM client_docs
    UNION ALL
    SELECT json, NULL, id FROM event_docs
)
SELECT
    TRY_CAST(json AS JSON) ->> 'baseEntityId' AS entity_id,
    count(client_id) AS client_rows,
    count(event_id) AS event_rows,
    max(client_id) AS last_client_id,
    max(event_id) AS last_event_id
FROM sides
WHERE entity_id IS NOT NULL
GROUP BY ALL
