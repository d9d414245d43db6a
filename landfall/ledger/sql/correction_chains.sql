-- Where each chain of corrections ends, found by walking back from the ends.
WITH RECURSIVE live AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
reached AS (
    SELECT rec_id, if(corrects_id IS NULL, 'rooted', 'broken') AS status, rec_id AS origin_id,
        0 AS depth
    FROM live
    WHERE corrects_id IS NULL OR corrects_id NOT IN (SELECT rec_id FROM live)
    UNION ALL
    SELECT live.rec_id, status, origin_id, depth + 1
    FROM reached JOIN live ON live.corrects_id = reached.rec_id
)
SELECT rec_id, coalesce(status, 'loop') AS status, origin_id, depth
FROM live LEFT JOIN reached USING (rec_id)
WHERE corrects_id IS NOT NULL
