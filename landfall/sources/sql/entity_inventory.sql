-- The data files of each entity, as the newest write of each path left them.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
),
newest AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT entity,
    count(*) FILTER (is_data) AS n_files,
    coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS total_bytes,
    count(*) FILTER (is_data AND size_bytes < 1048576) AS small_files,
    max(landed_at) FILTER (is_data) AS last_landed_at
FROM newest
GROUP BY entity
