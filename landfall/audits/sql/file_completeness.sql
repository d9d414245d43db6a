-- The files that are only in the storage log, or only in the rows.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
),
feeds AS (
    SELECT 'ledger_postings' AS entity, file_id FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, file_id FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, file_id FROM stock_moves
),
logged AS (
    SELECT * FROM writes
    WHERE entity IN ('ledger_postings', 'journal_lines', 'stock_moves')
        AND ends_with(path, '.parquet')
)
SELECT entity, file_id, 'no_rows' AS finding, 0::BIGINT AS n_rows, path, size_bytes
FROM logged ANTI JOIN feeds USING (entity, file_id)
UNION ALL
SELECT entity, file_id, 'not_logged', count(*), NULL, NULL
FROM feeds ANTI JOIN logged USING (entity, file_id)
GROUP BY entity, file_id
