WITH started AS (
    SELECT *, max(res_updated) OVER (PARTITION BY res_id ORDER BY res_ver) AS valid_from
    FROM resource_versions
)
SELECT
    pid,
    res_id,
    res_type,
    res_ver,
    valid_from,
    lead(valid_from) OVER (PARTITION BY res_id ORDER BY res_ver) AS valid_to,
    res_deleted_at IS NOT NULL AS is_deleted,
    TRY_CAST(res_text_vc AS JSON) ->> 'status' AS status
FROM started
