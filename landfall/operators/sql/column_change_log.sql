-- The columns in which each version of a journal line differs from the one before.
WITH versions AS (
    SELECT * FROM journal_lines
    QUALIFY row_number() OVER (PARTITION BY rec_id, rec_version ORDER BY landed_at) = 1
),
cells AS (
    SELECT rec_id, rec_version,
        unnest(['debit', 'credit', 'currency', 'due_date', 'status', 'description']) AS column_name,
        unnest([debit::VARCHAR, credit::VARCHAR, currency, due_date::VARCHAR, status::VARCHAR,
                description]) AS new_value
    FROM versions
    WHERE is_deleted IS NOT TRUE
)
SELECT rec_id, rec_version, column_name,
    lag(rec_version) OVER by_version AS previous_version,
    lag(new_value) OVER by_version AS old_value,
    new_value
FROM cells
WINDOW by_version AS (PARTITION BY rec_id, column_name ORDER BY rec_version)
QUALIFY previous_version IS NOT NULL AND old_value IS DISTINCT FROM new_value
