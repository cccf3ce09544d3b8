-- The runs that start from the stored tables: one per day of the raw log, or the recorded fetch.
SELECT 'raw' AS origin, fetched_at::DATE AS run_date, max(fetched_at) AS run_time
FROM raw_shortages
GROUP BY ALL
UNION ALL
SELECT 'fetch', DATE '2025-04-01', TIMESTAMP '2025-04-01 09:00:00'
