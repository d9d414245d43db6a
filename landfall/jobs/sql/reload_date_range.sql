-- The curated movements with February taken afresh from raw.
SELECT rec_id, rec_version, quantity, cost, modified_at, processing_time
FROM curated_moves
WHERE (modified_at >= '2024-02-01' AND modified_at < '2024-03-01') IS NOT TRUE
UNION ALL
SELECT rec_id, rec_version, quantity, cost, modified_at, TIMESTAMP '2024-04-01'
FROM stock_moves
WHERE modified_at >= '2024-02-01' AND modified_at < '2024-03-01'
