WITH events AS (
    SELECT
        id,
        server_version,
        doc ->> 'formSubmissionId' AS form_submission_id,
        json_normalize(json_remove(json_remove(doc, '$._id'), '$.serverVersion')) AS content
    FROM (SELECT *, TRY_CAST(json AS JSON) AS doc FROM event_docs WHERE date_deleted IS NULL)
)
SELECT
    id,
    form_submission_id,
    first_value(id) OVER sendings AS original_id,
    content = first_value(content) OVER sendings AS same_content,
    server_version - first_value(server_version) OVER sendings AS delay_ms
FROM events
WHERE form_submission_id IS NOT NULL
WINDOW sendings AS (PARTITION BY form_submission_id ORDER BY id)
QUALIFY id != original_id
