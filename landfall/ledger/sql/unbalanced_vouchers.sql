-- The vouchers whose live postings do not sum to zero or lack an amount.
WITH live AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
)
SELECT voucher,
    count(*) AS n_postings,
    count(*) - count(amount) AS n_null_amounts,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS imbalance,
    max(landed_at) AS last_landed_at
FROM live
WHERE voucher IS NOT NULL
GROUP BY voucher
HAVING imbalance <> 0 OR n_null_amounts > 0
