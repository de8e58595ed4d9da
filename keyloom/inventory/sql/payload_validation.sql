WITH documents (source_table, row_id, payload) AS (
    SELECT 'client_docs', id, json FROM client_docs
    UNION ALL
    SELECT 'event_docs', id, json FROM event_docs
    UNION ALL
    SELECT 'form_submissions', id, json FROM form_submissions
    UNION ALL
    SELECT 'resource_versions', pid, res_text_vc FROM resource_versions
),
kinds AS (
    SELECT *, coalesce(lower(json_type(TRY_CAST(payload AS JSON))), 'malformed') AS kind
    FROM documents
    WHERE payload IS NOT NULL
)
SELECT
    source_table,
    row_id,
    CASE
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        WHEN kind = 'varchar' THEN 'string'
        ELSE kind
    END AS problem,
    length(payload)::INTEGER AS payload_chars
FROM kinds
WHERE kind != 'object'
