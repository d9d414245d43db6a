-- The totals of each account and all accounts under it.
WITH RECURSIVE live AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
members AS (
    SELECT account_id, account_id AS member FROM ledger_accounts
    UNION
    SELECT m.account_id, a.account_id
    FROM members m JOIN ledger_accounts a ON a.parent_id = m.member
)
SELECT m.account_id,
    count(DISTINCT member) AS n_accounts,
    count(rec_id) AS n_postings,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS balance
FROM members m LEFT JOIN live ON live.account_id = m.member
GROUP BY m.account_id
