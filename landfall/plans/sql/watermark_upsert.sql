-- The watermark table after each entity's last valid request.
WITH parts AS (
    SELECT *, regexp_extract(
        trim(watermark_text, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']) AS part
    FROM watermark_updates
),
parsed AS (
    SELECT *,
        try_cast(trim(part.day || ' ' || part.clock) AS TIMESTAMP)
            - to_hours(coalesce(try_cast(part.sign || part.hours AS INTEGER), 0))
            - to_minutes(coalesce(try_cast(part.sign || part.minutes AS INTEGER), 0)) AS watermark
    FROM parts
),
applied AS (
    SELECT entity, watermark, count(*) OVER (PARTITION BY entity) AS n_applied
    FROM parsed
    WHERE watermark IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY requested_at DESC, update_id DESC) = 1
)
SELECT coalesce(a.entity, w.entity) AS entity,
    coalesce(a.watermark, w.last_watermark) AS last_watermark,
    coalesce(n_applied, 0) AS n_applied,
    CASE WHEN w.entity IS NULL THEN 'inserted' WHEN a.entity IS NULL THEN 'kept' ELSE 'updated' END
        AS action
FROM entity_watermarks w FULL JOIN applied a ON a.entity = w.entity
