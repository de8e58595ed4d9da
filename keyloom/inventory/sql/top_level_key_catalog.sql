WITH documents (source_table, doc_type, payload) AS (
    SELECT 'client_docs', 'client', json FROM client_docs
    UNION ALL
    SELECT 'event_docs', TRY_CAST(json AS JSON) ->> 'eventType', json FROM event_docs
    UNION ALL
    SELECT 'form_submissions', xform_id::VARCHAR, json FROM form_submissions
    UNION ALL
    SELECT 'resource_versions', res_type, res_text_vc FROM resource_versions
),
parsed AS (
    SELECT *, TRY_CAST(payload AS JSON) AS doc FROM documents
)
SELECT
    source_table,
    doc_type,
    member.key AS json_key,
    row_number() OVER (PARTITION BY source_table, doc_type ORDER BY member.key)::INTEGER AS key_no,
    count(*) AS present_rows,
    count(*) FILTER (member.type != 'NULL') AS filled_rows
FROM parsed, LATERAL json_each(doc) AS member
WHERE doc_type IS NOT NULL AND json_type(doc) = 'OBJECT'
GROUP BY source_table, doc_type, member.key
