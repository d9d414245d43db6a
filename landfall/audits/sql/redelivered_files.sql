-- The writes whose content had landed before under another path.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
)
SELECT file_id, entity, path,
    first(file_id) OVER same_content AS original_file_id,
    (epoch_us(landed_at) - epoch_us(first(landed_at) OVER same_content)) // 1000000 AS delay_seconds
FROM writes
WHERE is_data AND size_bytes > 0 AND checksum IS NOT NULL
WINDOW same_content AS (PARTITION BY entity, checksum, size_bytes ORDER BY landed_at, file_id)
QUALIFY path <> first(path) OVER same_content
