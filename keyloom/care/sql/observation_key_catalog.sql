WITH observations AS (
    SELECT id, doc ->> 'eventType' AS event_type, unnest(doc -> '$.obs[*]') AS observation
    FROM (SELECT *, TRY_CAST(json AS JSON) AS doc FROM event_docs)
),
attributes AS (
    SELECT *, unnest(json_keys(observation)) AS attribute_name FROM observations
)
SELECT
    event_type,
    coalesce(observation ->> 'formSubmissionField', '') AS field_name,
    attribute_name,
    count(*) AS element_count,
    count(DISTINCT id) AS event_count,
    count(*) - count(DISTINCT id) AS overwritten
FROM attributes
WHERE event_type IS NOT NULL AND attribute_name != 'formSubmissionField'
GROUP BY ALL
