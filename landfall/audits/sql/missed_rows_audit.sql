-- The versions of postings none of whose rows a nightly batch run loads.
WITH dated AS (
    SELECT *, landed_at::DATE AS night FROM ledger_postings
),
marks AS (
    SELECT night, greatest(TIMESTAMP '1970-01-01', max(max(modified_at)) OVER (
        ORDER BY night
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS watermark
    FROM dated
    GROUP BY night
),
met AS (
    SELECT * FROM dated JOIN marks USING (night)
)
SELECT rec_id, rec_version, modified_at, landed_at, watermark,
    CASE
        WHEN modified_at IS NULL THEN 'no_time'
        WHEN modified_at <= TIMESTAMP '1970-01-01' THEN 'placeholder'
        WHEN modified_at = watermark THEN 'tie'
        ELSE 'late'
    END AS reason
FROM met ANTI JOIN (FROM met WHERE modified_at > watermark) AS loaded USING (rec_id, rec_version)
QUALIFY row_number() OVER (PARTITION BY rec_id, rec_version ORDER BY landed_at) = 1
