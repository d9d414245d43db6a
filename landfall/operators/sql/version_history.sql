-- The interval in which each version of a posting was valid.
WITH versions AS (
    SELECT * FROM ledger_postings
    QUALIFY row_number() OVER (PARTITION BY rec_id, rec_version ORDER BY landed_at) = 1
),
started AS (
    SELECT *,
        max(if(modified_at > TIMESTAMP '1970-01-01', modified_at, landed_at))
            OVER (PARTITION BY rec_id ORDER BY rec_version) AS valid_from
    FROM versions
),
ended AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY rec_id ORDER BY rec_version) AS valid_to
    FROM started
)
SELECT rec_id, rec_version, account_id, amount, valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended
WHERE is_deleted IS NOT TRUE
