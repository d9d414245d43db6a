-- The old curated movements and the increment above their watermark.
SELECT rec_id, rec_version, quantity, place.site AS site, NULL::VARCHAR AS bin,
    NULL::VARCHAR[] AS serials, modified_at, processing_time, NULL::TIMESTAMP AS landed_at
FROM curated_moves
UNION ALL
SELECT rec_id, rec_version, quantity, place.site, place.bin, serials, modified_at, NULL, landed_at
FROM stock_moves
WHERE modified_at >
    (SELECT coalesce(max(last_watermark), TIMESTAMP '1970-01-01')
     FROM entity_watermarks WHERE entity = 'stock_moves')
