-- uses: normalize_records
WITH candidates AS (
    SELECT *, fetched_at AS ingested_at FROM normalize_records
    UNION ALL BY NAME
    SELECT * FROM shortages_clean
)
SELECT * EXCLUDE (page_id, pos, fetched_at)
         REPLACE (max(ingested_at) OVER (PARTITION BY shortage_key) AS ingested_at)
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY shortage_key
    ORDER BY update_date DESC NULLS LAST, fetched_at DESC NULLS LAST, page_id DESC, pos DESC
) = 1
