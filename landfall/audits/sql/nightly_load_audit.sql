-- What a nightly batch run loads and misses, per entity and day.
WITH feeds AS (
    SELECT 'ledger_postings' AS entity, modified_at AS time, landed_at FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, modifieddatetime AS time, landed_at FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, modified_at AS time, landed_at FROM stock_moves
),
dated AS (
    SELECT *, landed_at::DATE AS night FROM feeds
),
marks AS (
    SELECT entity, night, greatest(TIMESTAMP '1970-01-01', max(max(time)) OVER (
        PARTITION BY entity ORDER BY night
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS watermark
    FROM dated
    GROUP BY entity, night
),
met AS (
    SELECT * FROM dated JOIN marks USING (entity, night)
)
SELECT entity, landed_at::DATE AS day,
    watermark AS previous_watermark,
    greatest(watermark, max(time)) AS last_watermark,
    count(*) AS n_landed,
    count(*) FILTER (time > watermark) AS n_loaded,
    count(*) FILTER ((time > watermark) IS NOT TRUE) AS n_missed
FROM met
GROUP BY 1, 2, 3
