WITH versions AS (
    SELECT *, TRY_CAST(res_text_vc AS JSON) AS doc, res_type || '/'
            || if(resource_pid IS NULL, res_id::VARCHAR, coalesce(forced_id, '')) AS reference_string
    FROM resource_versions LEFT JOIN forced_ids ON resource_pid = res_id
),
patients AS (
    SELECT reference_string AS subject_reference, min(res_id) AS patient_res_id
    FROM versions
    WHERE res_type = 'Patient'
    GROUP BY ALL
),
observations AS (
    SELECT pid, res_updated, doc ->> '$.subject.reference' AS subject_reference
    FROM versions
    WHERE res_type = 'Observation' AND json_type(doc, '$.subject.reference') = 'VARCHAR'
)
SELECT
    observations.*,
    patient_res_id,
    earlier.res_ver AS patient_ver,
    if(earlier.pid IS NULL, NULL, earlier.res_deleted_at IS NOT NULL) AS patient_deleted,
    earlier.doc ->> '$.managingOrganization.reference' AS organization
FROM observations
LEFT JOIN patients USING (subject_reference)
LEFT JOIN versions AS earlier
    ON earlier.res_id = patient_res_id AND earlier.res_updated <= observations.res_updated
QUALIFY row_number() OVER (PARTITION BY observations.pid ORDER BY earlier.res_ver DESC) = 1
