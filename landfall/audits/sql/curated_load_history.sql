-- What each load added to the curated movements.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY rec_id, rec_version ORDER BY processing_time NULLS FIRST) AS appearance
    FROM curated_moves
)
SELECT processing_time,
    count(*) AS n_rows,
    count(*) FILTER (appearance = 1) AS new_versions,
    (sum(count(*)) OVER so_far)::BIGINT AS total_rows,
    max(max(modified_at)) OVER so_far AS high_watermark
FROM numbered
GROUP BY processing_time
WINDOW so_far AS (ORDER BY processing_time NULLS FIRST)
