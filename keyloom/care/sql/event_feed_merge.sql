WITH winners AS (
    SELECT * FROM (FROM event_docs UNION ALL FROM event_feed)
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id
        ORDER BY server_version DESC NULLS LAST, date_deleted DESC NULLS LAST, json DESC NULLS LAST
    )
)
SELECT
    winners.*,
    CASE
        WHEN id NOT IN (SELECT id FROM event_docs) THEN 'inserted'
        WHEN id IN (SELECT id FROM (FROM winners EXCEPT FROM event_docs)) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM winners
