-- uses: day_records
WITH moves AS (
    SELECT shortage_key, run_date, lag(status) OVER in_time AS from_status, status AS to_status
    FROM day_records
    WINDOW in_time AS (PARTITION BY shortage_key ORDER BY run_date)
    QUALIFY row_number() OVER in_time > 1 AND from_status IS DISTINCT FROM to_status
)
SELECT date_trunc('month', run_date)::DATE AS month_start, from_status, to_status,
       count(*) AS transition_count, count(DISTINCT shortage_key) AS key_count
FROM moves
GROUP BY ALL
