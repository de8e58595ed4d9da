WITH mentions AS (
    SELECT xform_id, date_created, doc ->> '__version__' AS version, unnest(json_keys(doc)) AS json_key
    FROM (SELECT *, TRY_CAST(json AS JSON) AS doc FROM form_submissions)
),
steps AS (
    SELECT
        xform_id,
        version AS form_version,
        lag(version) OVER (
            PARTITION BY xform_id ORDER BY min(date_created), version
        ) AS previous_version
    FROM mentions
    WHERE version IS NOT NULL
    GROUP BY xform_id, version
)
SELECT
    xform_id,
    form_version,
    previous_version,
    json_key,
    if(bool_and(version = form_version), 'added', 'dropped') AS change,
    count(*) AS submission_count
FROM steps JOIN mentions USING (xform_id)
WHERE previous_version IS NOT NULL AND version IN (form_version, previous_version)
GROUP BY xform_id, form_version, previous_version, json_key
HAVING count(DISTINCT version) = 1
