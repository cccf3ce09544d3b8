-- uses: normalize_records
WITH winners AS (
    SELECT * EXCLUDE (page_id, pos, fetched_at), fetched_at AS ingested_at
    FROM normalize_records
    QUALIFY row_number() OVER (
        PARTITION BY shortage_key ORDER BY fetched_at DESC, page_id DESC, pos DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM shortages_clean ANTI JOIN winners USING (shortage_key)
