-- The UTC time that each request's text means, if any.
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
)
SELECT update_id, entity, watermark, watermark IS NOT NULL AS is_valid FROM parsed
