WITH documents (source_table, doc_type, payload, deleted_at) AS (
    SELECT 'event_docs', TRY_CAST(json AS JSON) ->> 'eventType', json, date_deleted FROM event_docs
    UNION ALL
    SELECT 'form_submissions', xform_id::VARCHAR, json, deleted_at FROM form_submissions
    UNION ALL
    SELECT 'resource_versions', res_type, res_text_vc, res_deleted_at FROM resource_versions
)
SELECT
    source_table,
    doc_type,
    count(*) AS row_count,
    count(payload) AS payload_rows,
    count(deleted_at) AS deleted_rows
FROM documents
GROUP BY ALL
