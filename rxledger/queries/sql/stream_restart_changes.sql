-- uses: runs, run_snapshots
SELECT run_date AS change_date, shortage_key, change_type
FROM run_snapshots JOIN runs USING (origin, run_date)
WHERE origin = 'raw' AND change_type IS NOT NULL
