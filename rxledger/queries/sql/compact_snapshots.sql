WITH islands AS (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date) - row_number() OVER (
        PARTITION BY shortage_key, record_hash, status, update_date ORDER BY snapshot_date
    ) AS island
    FROM shortages_snapshot
)
SELECT shortage_key, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS snapshot_count, record_hash, status, update_date
FROM islands
GROUP BY shortage_key, record_hash, status, update_date, island
