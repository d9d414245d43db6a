-- Each stored watermark against the files that have landed since.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
),
landed AS (
    SELECT * FROM writes WHERE landed_at < '2024-04-01'
),
entities AS (
    SELECT entity, last_watermark, entity IN (SELECT entity FROM landed) AS has_folder
    FROM (SELECT DISTINCT entity FROM landed) FULL JOIN entity_watermarks USING (entity)
)
SELECT e.entity, last_watermark,
    if(has_folder, count(file_id), NULL) AS pending_files,
    if(has_folder, coalesce(sum(size_bytes), 0), NULL)::BIGINT AS pending_bytes,
    min(landed_at) AS pending_since,
    CASE
        WHEN NOT has_folder THEN 'no_folder'
        WHEN last_watermark IS NULL AND pending_files > 0 THEN 'never_loaded'
        WHEN last_watermark > '2024-04-01' THEN 'in_future'
        WHEN pending_since < '2024-03-31' THEN 'behind'
        ELSE 'ok'
    END AS finding
FROM entities e LEFT JOIN landed l ON l.entity = e.entity AND is_data
    AND landed_at > coalesce(last_watermark, TIMESTAMP '1970-01-01')
GROUP BY e.entity, last_watermark, has_folder
