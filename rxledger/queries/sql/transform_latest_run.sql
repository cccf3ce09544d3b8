-- uses: normalize_records
WITH latest AS (SELECT max(fetched_at) AS run_time FROM raw_shortages),
winners AS (
    SELECT * EXCLUDE (page_id, pos, fetched_at), (FROM latest) AS ingested_at
    FROM normalize_records
    WHERE fetched_at::DATE = (FROM latest)::DATE
    QUALIFY row_number() OVER (
        PARTITION BY shortage_key ORDER BY fetched_at DESC, page_id DESC, pos DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM shortages_clean ANTI JOIN winners USING (shortage_key)
