WITH RECURSIVE versions AS (
    SELECT *, TRY_CAST(res_text_vc AS JSON) AS doc, res_type || '/'
            || if(resource_pid IS NULL, res_id::VARCHAR, coalesce(forced_id, '')) AS reference_string
    FROM resource_versions LEFT JOIN forced_ids ON resource_pid = res_id
),
live AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY res_id ORDER BY res_ver DESC) = 1
        AND res_deleted_at IS NULL
),
locations AS (
    SELECT part.res_id, coalesce(part.doc ->> 'name', '') AS name, min(whole.res_id) AS parent_res_id
    FROM live AS part
    LEFT JOIN live AS whole
        ON whole.res_type = 'Location'
        AND whole.reference_string = (part.doc ->> '$.partOf.reference')
    WHERE part.res_type = 'Location'
    GROUP BY ALL
),
rooted AS (
    SELECT res_id, res_id AS root_res_id, 0 AS depth, name AS name_path
    FROM locations
    WHERE parent_res_id IS NULL
    UNION ALL
    SELECT locations.res_id, root_res_id, depth + 1, name_path || ' > ' || name
    FROM rooted JOIN locations ON parent_res_id = rooted.res_id
)
SELECT res_id, parent_res_id, root_res_id, depth, name_path, root_res_id IS NULL AS in_cycle
FROM locations LEFT JOIN rooted USING (res_id)
