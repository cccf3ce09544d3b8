-- uses: day_records
WITH texts AS (
    SELECT shortage_key, run_date AS seen_date, COLUMNS(* EXCLUDE (
        origin, page_id, pos, fetched_at, run_date, shortage_key, record_hash
    ))::VARCHAR
    FROM day_records
),
long AS (
    FROM texts
    UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (shortage_key, seen_date))))
)
SELECT shortage_key, seen_date, field, lag(new_value) OVER in_time AS old_value, new_value
FROM long
WINDOW in_time AS (PARTITION BY shortage_key, field ORDER BY seen_date)
QUALIFY row_number() OVER in_time > 1 AND old_value IS DISTINCT FROM new_value
