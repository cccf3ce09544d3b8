-- uses: run_snapshots
SELECT run_date AS change_date, shortage_key, change_type
FROM run_snapshots
WHERE origin = 'stored' AND change_type IS NOT NULL
  AND run_date > (SELECT min(snapshot_date) FROM shortages_snapshot)
