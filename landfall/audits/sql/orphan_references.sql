-- The accounts and debtors that live records name but that do not exist.
WITH postings AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
lines AS (
    SELECT * FROM (
        SELECT * FROM journal_lines
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
debtors AS (
    SELECT debtor_id FROM debtor_snapshots
    WHERE landed_at = (SELECT max(landed_at) FROM debtor_snapshots)
),
orphans AS (
    SELECT 'ledger_postings' AS entity, 'account_id' AS column_name, account_id AS missing_id,
        landed_at
    FROM postings ANTI JOIN ledger_accounts USING (account_id)
    UNION ALL
    SELECT 'journal_lines' AS entity, 'account_id' AS column_name, account_id AS missing_id,
        landed_at
    FROM lines ANTI JOIN ledger_accounts USING (account_id)
    UNION ALL
    SELECT 'journal_lines' AS entity, 'debtor_id' AS column_name, debtor_id AS missing_id,
        landed_at
    FROM lines ANTI JOIN debtors USING (debtor_id)
)
SELECT entity, column_name, missing_id, count(*) AS n_records, min(landed_at) AS first_landed_at
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
