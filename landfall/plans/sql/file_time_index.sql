-- The range of modification times in each raw file.
WITH feeds AS (
    SELECT 'ledger_postings' AS entity, modified_at AS time, file_id FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, modifieddatetime AS time, file_id FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, modified_at AS time, file_id FROM stock_moves
)
SELECT entity, file_id,
    count(*) AS n_rows,
    count(*) - count(time) AS n_untimed,
    min(time) AS min_time,
    max(time) AS max_time,
    count(*) FILTER (time > coalesce(last_watermark, TIMESTAMP '1970-01-01')) > 0 AS must_read
FROM feeds LEFT JOIN entity_watermarks USING (entity)
GROUP BY entity, file_id
