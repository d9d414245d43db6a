-- How January differs between the ledger at its close and the ledger now.
WITH at_close AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings WHERE landed_at < '2024-02-01'
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
today AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
)
SELECT rec_id,
    CASE WHEN t.rec_id IS NULL THEN 'added' WHEN n.rec_id IS NULL THEN 'removed' ELSE 'restated' END
        AS change_type,
    t.account_id AS account_then, n.account_id AS account_now,
    t.amount AS amount_then, n.amount AS amount_now
FROM (FROM at_close WHERE accounting_date BETWEEN '2024-01-01' AND '2024-01-31') t
FULL JOIN (FROM today WHERE accounting_date BETWEEN '2024-01-01' AND '2024-01-31') n USING (rec_id)
WHERE t.rec_id IS NULL OR n.rec_id IS NULL
    OR t.account_id IS DISTINCT FROM n.account_id OR t.amount IS DISTINCT FROM n.amount
