-- When each entity last delivered, and its longest silence.
WITH writes AS (
    SELECT *, split_part(path, '/', 1) AS entity, regexp_matches(path, '/[^_./][^/]*$') AS is_data
    FROM landing_files
    WHERE contains(path, '/') AND split_part(path, '/', 1) <> 'schemas'
),
gaps AS (
    SELECT entity, landed_at,
        epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (PARTITION BY entity ORDER BY landed_at))
            AS micros
    FROM (SELECT DISTINCT entity, landed_at FROM writes WHERE is_data AND landed_at < '2024-04-01')
)
SELECT entity,
    max(landed_at) AS last_landed_at,
    (epoch_us(TIMESTAMP '2024-04-01') - epoch_us(max(landed_at))) // 1000000 AS age_seconds,
    max(micros) // 1000000 AS longest_gap_seconds,
    count(*) FILTER (micros > 86400000000) AS n_long_gaps,
    coalesce(max(landed_at) < '2024-03-31', true) AS is_stale
FROM (SELECT DISTINCT entity FROM writes WHERE landed_at < '2024-04-01')
LEFT JOIN gaps USING (entity)
GROUP BY entity
