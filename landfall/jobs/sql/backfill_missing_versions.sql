-- The versions that had landed by the last load but are not curated.
WITH expected AS (
    SELECT * FROM stock_moves
    WHERE coalesce(landed_at < (SELECT max(processing_time) FROM curated_moves), true)
)
SELECT rec_id, rec_version, item_no, quantity, cost, modified_at,
    TIMESTAMP '2024-04-01' AS processing_time
FROM expected ANTI JOIN curated_moves USING (rec_id, rec_version)
QUALIFY row_number() OVER (PARTITION BY rec_id, rec_version ORDER BY landed_at) = 1
