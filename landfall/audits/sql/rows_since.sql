-- How many curated movements were processed after the stored watermark.
WITH stored_mark AS (
    SELECT max(last_watermark) AS mark FROM entity_watermarks WHERE entity = 'stock_moves'
)
SELECT 'stock_moves' AS entity,
    coalesce(mark, TIMESTAMP '1970-01-01') AS last_watermark,
    mark IS NULL AS first_run,
    (SELECT count(*) FROM curated_moves WHERE mark IS NULL OR processing_time > mark)
        AS n_processed,
    (SELECT count(*) FROM curated_moves) AS total_rows
FROM stored_mark
