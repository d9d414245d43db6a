-- The earliest of each set of curated rows that differ only in processing_time.
SELECT *, count(*) OVER copies - 1 AS n_removed
FROM curated_moves
WINDOW copies AS (
    PARTITION BY rec_id, rec_version, item_no, quantity, cost, place, lot_no, modified_at)
QUALIFY row_number() OVER (copies ORDER BY processing_time NULLS FIRST) = 1
