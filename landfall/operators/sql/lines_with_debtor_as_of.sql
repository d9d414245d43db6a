-- Each live journal line with its debtor in the export then in force.
WITH live AS (
    SELECT * FROM (
        SELECT * FROM journal_lines
        QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY rec_version DESC, landed_at) = 1
    )
    WHERE is_deleted IS NOT TRUE
),
exports AS (
    SELECT DISTINCT landed_at FROM debtor_snapshots
),
dated AS (
    SELECT rec_id, debtor_id,
        (SELECT max(e.landed_at) FROM exports e WHERE e.landed_at <= modifieddatetime) AS export_at
    FROM live
    WHERE debtor_id IS NOT NULL
)
SELECT DISTINCT rec_id, l.debtor_id, export_at, d.debtor_id IS NOT NULL AS found,
    debtor_group, credit_limit, blocked
FROM dated l LEFT JOIN debtor_snapshots d ON d.debtor_id = l.debtor_id AND d.landed_at = export_at
