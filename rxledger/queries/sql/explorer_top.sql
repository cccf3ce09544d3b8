SELECT *, row_number() OVER (ORDER BY ingested_at DESC, shortage_key) AS sort_order
FROM shortages_clean
WHERE status = 'Current' OR NOT EXISTS (FROM shortages_clean WHERE status = 'Current')
QUALIFY sort_order <= 500
