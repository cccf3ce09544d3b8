-- uses: day_records
SELECT * EXCLUDE (origin, page_id, pos, fetched_at, run_date), fetched_at AS ingested_at
FROM day_records
QUALIFY run_date = max(run_date) OVER (PARTITION BY shortage_key)
