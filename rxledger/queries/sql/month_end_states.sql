-- uses: day_records
WITH months AS (
    SELECT last_day(unnest(
        generate_series(date_trunc('month', min(run_date)), max(run_date), INTERVAL 1 MONTH)
    )) AS month_end
    FROM day_records
)
SELECT month_end, shortage_key, status, update_date, record_hash, run_date AS last_seen
FROM months JOIN day_records ON run_date <= month_end
QUALIFY run_date = max(run_date) OVER (PARTITION BY month_end, shortage_key)
