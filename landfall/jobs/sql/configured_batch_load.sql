-- What one configured batch run writes for each due entity.
WITH settings AS (
    SELECT * FROM (SELECT DISTINCT * FROM entity_config WHERE entity_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY entity_name) = 1
),
due AS (
    SELECT entity_name AS entity, target_schema || '.' || target_table AS target,
        incremental_load IS FALSE AS in_full,
        lower(coalesce(incremental_field, 'modified_at')) AS field,
        coalesce(w.last_watermark, TIMESTAMP '1970-01-01') AS mark
    FROM settings LEFT JOIN entity_watermarks w ON w.entity = entity_name
    WHERE is_active AND target IS NOT NULL AND (last_processed_timestamp IS NULL
        OR last_processed_timestamp + CASE lower(trim(refresh_frequency, ' '))
            WHEN 'hourly' THEN INTERVAL 1 HOUR WHEN 'daily' THEN INTERVAL 1 DAY
            WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
        END <= '2024-04-01')
),
times AS (
    SELECT 'ledger_postings' AS entity, 'landed_at' AS field, landed_at AS time
    FROM ledger_postings
    UNION ALL
    SELECT 'ledger_postings' AS entity, 'modified_at' AS field, modified_at AS time
    FROM ledger_postings
    UNION ALL
    SELECT 'journal_lines' AS entity, 'landed_at' AS field, landed_at AS time
    FROM journal_lines
    UNION ALL
    SELECT 'journal_lines' AS entity, 'modifieddatetime' AS field, modifieddatetime AS time
    FROM journal_lines
    UNION ALL
    SELECT 'stock_moves' AS entity, 'landed_at' AS field, landed_at AS time
    FROM stock_moves
    UNION ALL
    SELECT 'stock_moves' AS entity, 'modified_at' AS field, modified_at AS time
    FROM stock_moves
    UNION ALL
    SELECT 'debtor_snapshots' AS entity, 'landed_at' AS field, landed_at AS time
    FROM debtor_snapshots
    UNION ALL
    SELECT 'ledger_accounts' AS entity, 'landed_at' AS field, landed_at AS time
    FROM ledger_accounts
    UNION ALL
    SELECT 'ledger_accounts' AS entity, 'modified_at' AS field, modified_at AS time
    FROM ledger_accounts
),
time_fields(entity, fields) AS (
    VALUES ('ledger_postings', ['landed_at', 'modified_at']),
        ('journal_lines', ['landed_at', 'modifieddatetime']),
        ('stock_moves', ['landed_at', 'modified_at']),
        ('debtor_snapshots', ['landed_at']),
        ('ledger_accounts', ['landed_at', 'modified_at'])
)
SELECT d.entity, target,
    if(in_full, 'full', 'incremental') AS mode,
    count(time) FILTER (in_full OR time > mark) AS n_rows,
    if(in_full, NULL, greatest(mark, max(time))) AS last_watermark
FROM due d
JOIN time_fields f ON f.entity = d.entity AND (in_full OR list_contains(fields, d.field))
LEFT JOIN times t ON t.entity = d.entity AND t.field = if(in_full, 'landed_at', d.field)
GROUP BY d.entity, target, in_full, mark
