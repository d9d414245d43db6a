-- The postings that break a rule, with all the rules that they break.
SELECT rec_id, rec_version, file_id,
    concat_ws(',',
        if(p.modified_at > TIMESTAMP '1970-01-01', NULL, 'no_time'),
        if(is_deleted OR amount IS NOT NULL, NULL, 'no_amount'),
        if(is_deleted OR accounting_date > '1900-01-01', NULL, 'no_date'),
        if(is_deleted OR a.account_id IS NOT NULL, NULL, 'unknown_account')) AS reasons
FROM ledger_postings p LEFT JOIN ledger_accounts a ON a.account_id = p.account_id
WHERE reasons <> ''
