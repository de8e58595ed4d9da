WITH events AS (
    SELECT *, TRY_CAST(json AS JSON) AS doc FROM event_docs WHERE date_deleted IS NULL
),
entries AS (
    SELECT id, unnest(TRY_CAST(doc ->> '$.details.form_submission_ids' AS JSON) -> '$[*]') AS entry
    FROM events
    WHERE (doc ->> 'eventType') = 'Contact Visit'
),
listed AS (
    SELECT DISTINCT id AS visit_id, entry ->> '$' AS form_submission_id
    FROM entries
    WHERE json_type(entry) = 'VARCHAR'
)
SELECT
    visit_id,
    form_submission_id,
    count(id) AS match_count,
    min(id) AS event_id,
    first(doc ->> 'eventType' ORDER BY id) AS event_type
FROM listed LEFT JOIN events ON form_submission_id = (doc ->> 'formSubmissionId')
GROUP BY ALL
