-- The first 25 live postings of each company by the digest of their id.
WITH live AS (
    SELECT * FROM (
        SELECT * FROM ledger_postings
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
coded AS (
    SELECT *, upper(replace(trim(company, ' '), 'ß', 'SS')) AS company_code FROM live
)
SELECT company_code,
    (row_number() OVER (PARTITION BY company_code
        ORDER BY sha256(rec_id::VARCHAR), rec_id))::INTEGER
        AS position,
    rec_id, rec_version, amount,
    count(*) OVER (PARTITION BY company_code) AS group_size
FROM coded
QUALIFY position <= 25
