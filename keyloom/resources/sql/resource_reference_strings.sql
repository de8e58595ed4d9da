SELECT
    res_id,
    res_type,
    resource_pid IS NOT NULL AS has_forced_id,
    res_type || '/'
        || if(resource_pid IS NULL, res_id::VARCHAR, coalesce(forced_id, '')) AS reference_string,
    count(*) AS version_count
FROM resource_versions LEFT JOIN forced_ids ON resource_pid = res_id
GROUP BY ALL
