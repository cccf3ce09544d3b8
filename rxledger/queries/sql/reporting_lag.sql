-- uses: day_records
WITH updates AS (
    SELECT run_date, run_date - update_date AS lag_days
    FROM day_records AS d
    WHERE lag_days >= 0 AND update_date > (
        SELECT max(update_date) FROM day_records
        WHERE shortage_key = d.shortage_key AND run_date < d.run_date
    )
)
SELECT date_trunc('month', run_date)::DATE AS month_start, count(*) AS update_count,
       quantile_cont(lag_days, 0.5) AS median_lag_days,
       quantile_cont(lag_days, 0.9) AS p90_lag_days, max(lag_days) AS max_lag_days
FROM updates
GROUP BY ALL
