WITH visits AS (
    SELECT
        doc ->> 'team' AS team,
        doc ->> 'baseEntityId' AS entity_id,
        TRY_CAST(doc ->> '$.details.attention_flag_facts' AS JSON) AS facts,
        CASE WHEN regexp_full_match(doc ->> 'eventDate', '\d{4}-\d\d-\d\dT.*(Z|[-+]\d\d:\d\d)')
            THEN timezone('UTC', TRY_CAST(doc ->> 'eventDate' AS TIMESTAMPTZ)) END AS event_time
    FROM (SELECT *, TRY_CAST(json AS JSON) AS doc FROM event_docs WHERE date_deleted IS NULL)
    WHERE (doc ->> 'eventType') = 'Contact Visit'
)
SELECT
    date_trunc('month', event_time)::DATE AS month_start,
    team,
    fact.key AS flag,
    count(*) AS assessed_visits,
    count(*) FILTER (lower(fact.value ->> '$') = 'true') AS flagged_visits,
    count(DISTINCT entity_id) FILTER (lower(fact.value ->> '$') = 'true') AS flagged_clients
FROM visits, LATERAL json_each(facts) AS fact
WHERE team IS NOT NULL AND event_time IS NOT NULL AND json_type(facts) = 'OBJECT'
GROUP BY ALL
