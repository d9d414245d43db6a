-- Each entity's rows by where they lie relative to its watermark.
WITH feeds AS (
    SELECT 'ledger_postings' AS entity, modified_at AS time FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, modifieddatetime AS time FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, modified_at AS time FROM stock_moves
    UNION ALL
    SELECT 'ledger_accounts' AS entity, modified_at AS time FROM ledger_accounts
),
marks AS (
    SELECT entity, coalesce(last_watermark, TIMESTAMP '1970-01-01') AS mark
    FROM (VALUES ('ledger_postings'), ('journal_lines'), ('stock_moves'), ('ledger_accounts'))
        AS entities(entity)
    LEFT JOIN entity_watermarks USING (entity)
)
SELECT m.entity, mark AS last_watermark,
    count(*) FILTER (time > mark) AS n_new,
    count(*) FILTER (time = mark) AS n_tied,
    count(*) FILTER (time < mark) AS n_older,
    count(f.entity) FILTER (time IS NULL) AS n_untimed,
    coalesce(max(time) FILTER (time > mark), mark) AS next_watermark
FROM marks m LEFT JOIN feeds f ON f.entity = m.entity
GROUP BY m.entity, mark
