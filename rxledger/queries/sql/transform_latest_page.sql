-- uses: normalize_records
WITH winners AS (
    SELECT * EXCLUDE (page_id, pos, fetched_at), fetched_at AS ingested_at
    FROM normalize_records
    WHERE page_id = (SELECT id FROM raw_shortages ORDER BY fetched_at DESC, id DESC LIMIT 1)
    QUALIFY pos = max(pos) OVER (PARTITION BY shortage_key)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM shortages_clean ANTI JOIN winners USING (shortage_key)
