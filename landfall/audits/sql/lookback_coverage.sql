-- The versions that nightly runs load and lose under each length of lookback.
WITH feeds AS (
    SELECT 'ledger_postings' AS entity, modified_at AS time, rec_id, rec_version, landed_at
    FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, modifieddatetime AS time, rec_id, rec_version, landed_at
    FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, modified_at AS time, rec_id, rec_version, landed_at
    FROM stock_moves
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
SELECT entity, lookback_days,
    count(DISTINCT (rec_id, rec_version)) AS n_versions,
    count(DISTINCT (rec_id, rec_version)) FILTER (
        time > greatest(watermark - to_days(lookback_days), TIMESTAMP '1970-01-01')) AS n_loaded,
    n_versions - n_loaded AS n_lost
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30]) AS lookback_days FROM met)
GROUP BY entity, lookback_days
