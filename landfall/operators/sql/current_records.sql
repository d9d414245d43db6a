-- The latest version of each posting that is not deleted.
WITH live AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
)
SELECT rec_id, rec_version, company, voucher, account_id, accounting_date, amount, memo, modified_at
FROM live
