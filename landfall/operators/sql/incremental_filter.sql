-- The postings above their stored watermark.
SELECT rec_id, rec_version, company, account_id, amount, memo, is_deleted, modified_at
FROM ledger_postings
WHERE modified_at >
    (SELECT coalesce(max(last_watermark), TIMESTAMP '1970-01-01')
     FROM entity_watermarks WHERE entity = 'ledger_postings')
