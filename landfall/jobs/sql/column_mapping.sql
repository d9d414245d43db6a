-- The postings under their curated names and forms.
SELECT rec_id AS posting_id,
    rec_version AS version,
    upper(replace(trim(company, ' '), 'ß', 'SS')) AS company_code,
    CASE WHEN accounting_date > '1900-01-01' THEN accounting_date END AS posted_on,
    CASE WHEN amount > 0 THEN amount WHEN amount <= 0 THEN 0 END::DECIMAL(18, 2) AS debit,
    CASE WHEN amount < 0 THEN -amount WHEN amount >= 0 THEN 0 END::DECIMAL(18, 2) AS credit,
    nullif(string_split(dimensions, '-')[1], '') AS business_unit,
    nullif(string_split(dimensions, '-')[2], '') AS cost_centre,
    nullif(string_split(dimensions, '-')[3], '') AS project,
    is_deleted IS TRUE AS deleted,
    modified_at AS changed_at
FROM ledger_postings
