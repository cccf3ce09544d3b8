-- uses: day_records
WITH starts AS (
    SELECT shortage_key, run_date AS start_date, therapeutic_category
    FROM day_records
    QUALIFY status = 'Current'
        AND lag(status) OVER (PARTITION BY shortage_key ORDER BY run_date) IS DISTINCT
        FROM 'Current'
),
ends AS (
    SELECT shortage_key, run_date AS end_date, status AS end_status
    FROM day_records
    WHERE status IS DISTINCT FROM 'Current'
)
SELECT starts.shortage_key,
       row_number() OVER (PARTITION BY starts.shortage_key ORDER BY start_date) AS episode_no,
       start_date, end_date, end_status,
       coalesce(end_date, (SELECT max(run_date) FROM day_records)) - start_date AS duration_days,
       therapeutic_category
FROM starts ASOF LEFT JOIN ends ON starts.shortage_key = ends.shortage_key AND start_date < end_date
