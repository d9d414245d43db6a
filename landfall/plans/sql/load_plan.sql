-- How each configured or discovered entity loads, or why it cannot.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
),
settings AS (
    SELECT * FROM (SELECT DISTINCT * FROM entity_config WHERE entity_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY entity_name) = 1
),
entities AS (
    SELECT entity FROM writes
    UNION
    SELECT entity_name FROM entity_config WHERE entity_name IS NOT NULL
),
judged AS (
    SELECT *,
        CASE
            WHEN NOT EXISTS (FROM entity_config c WHERE c.entity_name = e.entity)
                THEN 'unconfigured'
            WHEN s.entity_name IS NULL THEN 'conflict'
            WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN target_schema IS NULL OR target_table IS NULL THEN 'no_target'
            WHEN entity NOT IN (SELECT entity FROM writes) THEN 'no_folder'
            WHEN incremental_load IS FALSE THEN 'full'
            ELSE 'incremental'
        END AS action
    FROM entities e LEFT JOIN settings s ON s.entity_name = e.entity
)
SELECT entity, action,
    if(action IN ('full', 'incremental'), target_schema || '.' || target_table, NULL) AS target,
    if(action = 'incremental', coalesce(incremental_field, 'modified_at'), NULL)
        AS incremental_field,
    if(action = 'incremental', coalesce(last_watermark, TIMESTAMP '1970-01-01'), NULL)
        AS from_watermark
FROM judged LEFT JOIN entity_watermarks USING (entity)
