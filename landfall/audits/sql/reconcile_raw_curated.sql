-- The versions on which raw and curated movements disagree.
WITH expected AS (
    SELECT * FROM stock_moves
    WHERE coalesce(landed_at < (SELECT max(processing_time) FROM curated_moves), true)
),
in_raw AS (
    SELECT rec_id, rec_version, count(*) AS n,
        list_sort(list(DISTINCT to_json((item_no, quantity, cost::VARCHAR, modified_at))))
            AS contents
    FROM expected
    GROUP BY ALL
),
in_curated AS (
    SELECT rec_id, rec_version, count(*) AS n,
        list_sort(list(DISTINCT to_json((item_no, quantity, cost::VARCHAR, modified_at))))
            AS contents
    FROM curated_moves
    GROUP BY ALL
)
SELECT rec_id, rec_version,
    CASE
        WHEN c.n IS NULL THEN 'missing'
        WHEN r.n IS NULL THEN 'unexpected'
        WHEN r.contents <> c.contents THEN 'altered'
        WHEN c.n > r.n THEN 'extra_copies'
        WHEN c.n < r.n THEN 'fewer_copies'
    END AS finding,
    coalesce(r.n, 0) AS raw_rows,
    coalesce(c.n, 0) AS curated_rows
FROM in_raw r FULL JOIN in_curated c USING (rec_id, rec_version)
WHERE finding IS NOT NULL
