-- uses: day_records
-- Each known key's state on every calendar day of the archive.
WITH days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS state_date
    FROM day_records
),
held AS (
    SELECT *,
           lead(run_date, 1, 'infinity') OVER (PARTITION BY shortage_key ORDER BY run_date)
               AS next_date
    FROM day_records
)
SELECT state_date, run_date, shortage_key, record_hash, status, therapeutic_category,
       initial_posting_date
FROM days JOIN held ON state_date >= run_date AND state_date < next_date
