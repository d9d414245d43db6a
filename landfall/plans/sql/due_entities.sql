-- The active entities that have never run or whose period has passed.
WITH settings AS (
    SELECT * FROM (SELECT DISTINCT * FROM entity_config WHERE entity_name IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY entity_name) = 1
)
SELECT entity_name AS entity,
    lower(trim(refresh_frequency, ' ')) AS frequency,
    last_processed_timestamp + CASE lower(trim(refresh_frequency, ' '))
        WHEN 'hourly' THEN INTERVAL 1 HOUR WHEN 'daily' THEN INTERVAL 1 DAY
        WHEN 'weekly' THEN INTERVAL 7 DAY WHEN 'monthly' THEN INTERVAL 1 MONTH
    END AS due_at
FROM settings
WHERE is_active AND (last_processed_timestamp IS NULL OR due_at <= '2024-04-01')
