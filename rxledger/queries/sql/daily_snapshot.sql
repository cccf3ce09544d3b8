SELECT DATE '2025-03-31' AS snapshot_date, shortage_key, record_hash, status, update_date
FROM shortages_clean
UNION ALL
SELECT * FROM shortages_snapshot
WHERE snapshot_date != DATE '2025-03-31'
   OR shortage_key NOT IN (SELECT shortage_key FROM shortages_clean)
