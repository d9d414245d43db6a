-- The watermark of each folder, or the epoch on a first run.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
)
SELECT entity,
    coalesce(w.last_watermark, TIMESTAMP '1970-01-01') AS last_watermark,
    w.last_watermark IS NULL AS first_run
FROM (SELECT DISTINCT entity FROM writes) LEFT JOIN entity_watermarks w USING (entity)
