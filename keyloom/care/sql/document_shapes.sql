WITH shapes AS (
    SELECT
        doc ->> 'eventType' AS event_type,
        list_sort(json_keys(doc)) AS keys,
        count(*) AS event_count,
        min(id) AS first_id
    FROM (SELECT *, TRY_CAST(json AS JSON) AS doc FROM event_docs)
    WHERE event_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    event_type,
    to_json(keys)::VARCHAR AS shape,
    len(keys)::INTEGER AS key_count,
    event_count,
    first_id,
    rank() OVER (PARTITION BY event_type ORDER BY event_count DESC, first_id)::INTEGER AS shape_rank
FROM shapes
