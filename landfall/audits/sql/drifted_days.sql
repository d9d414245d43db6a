-- The days on which raw and curated movements are not the same bag of rows.
WITH expected AS (
    SELECT * FROM stock_moves
    WHERE coalesce(landed_at < (SELECT max(processing_time) FROM curated_moves), true)
),
counted AS (
    SELECT rec_id, rec_version, item_no, quantity, cost, modified_at,
        count(*) FILTER (is_raw) AS n_raw, count(*) FILTER (NOT is_raw) AS n_curated
    FROM (SELECT rec_id, rec_version, item_no, quantity, cost, modified_at, true AS is_raw
          FROM expected
          UNION ALL
          SELECT rec_id, rec_version, item_no, quantity, cost, modified_at, false
          FROM curated_moves)
    GROUP BY ALL
)
SELECT modified_at::DATE AS day,
    sum(n_raw)::BIGINT AS raw_rows,
    sum(n_curated)::BIGINT AS curated_rows
FROM counted
GROUP BY 1
HAVING bool_or(n_raw <> n_curated)
