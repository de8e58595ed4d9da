SELECT
    TRY_CAST(json AS JSON) ->> 'eventType' AS event_type,
    count(*) AS row_count,
    count(date_deleted) AS deleted_rows,
    min(id) AS min_id,
    max(id) AS max_id,
    sum(coalesce(strlen(json), 0))::BIGINT AS payload_bytes
FROM event_docs
GROUP BY ALL
