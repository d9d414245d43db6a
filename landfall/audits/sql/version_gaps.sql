-- The runs of versions that were never delivered.
WITH feeds AS (
    SELECT 'ledger_postings' AS entity, rec_id, rec_version, landed_at FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, rec_id, rec_version, landed_at FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, rec_id, rec_version, landed_at FROM stock_moves
)
SELECT entity, rec_id,
    lag(rec_version, 1, 0) OVER (PARTITION BY entity, rec_id ORDER BY rec_version) + 1
        AS first_missing,
    rec_version - 1 AS last_missing,
    min(landed_at) AS noticed_at
FROM feeds
WHERE rec_version >= 1
GROUP BY entity, rec_id, rec_version
QUALIFY first_missing <= last_missing
