-- uses: run_snapshots
SELECT change_date, shortage_key, change_type
FROM shortage_changes
WHERE change_date != DATE '2025-03-31'
UNION ALL
SELECT run_date, shortage_key, change_type
FROM run_snapshots
WHERE origin = 'stored' AND run_date = DATE '2025-03-31' AND change_type IS NOT NULL
