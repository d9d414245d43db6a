-- The top-level fields of each schema file, or one row for a file that cannot be used.
WITH files AS (
    SELECT regexp_extract(path, '^schemas/([^/]+)_schema\.json$', 1) AS entity,
        CASE WHEN json_valid(content) THEN content ELSE '{}' END::JSON AS document
    FROM schema_files
    WHERE regexp_matches(path, '^schemas/([^/]+)_schema\.json$')
),
fields AS (
    SELECT entity, unnest(list) AS field, generate_subscripts(list, 1) AS position
    FROM (SELECT entity, json_extract(document, '$.fields[*]') AS list FROM files
          WHERE (document ->> 'type') = 'struct')
)
SELECT entity,
    coalesce(position, 0)::INTEGER AS position,
    CASE WHEN position IS NULL THEN 'inferred' ELSE 'declared' END AS schema_source,
    field ->> 'name' AS field_name,
    coalesce(field ->> '$.type.type', field ->> 'type') AS field_type,
    (field ->> 'nullable')::BOOLEAN AS nullable
FROM files LEFT JOIN fields USING (entity)
