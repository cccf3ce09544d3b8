WITH days AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS baseline_date
    FROM shortages_snapshot
    GROUP BY snapshot_date
),
baselines AS (
    SELECT snapshot_date AS baseline_date, shortage_key, record_hash AS old_hash,
           status AS old_status
    FROM shortages_snapshot
)
SELECT snapshot_date AS change_date, shortage_key,
       CASE
           WHEN old_hash IS NULL THEN 'NEW'
           WHEN contains(lower(status), 'resolved') AND old_status IS DISTINCT
           FROM status THEN 'RESOLVED'
           WHEN old_hash != record_hash THEN 'UPDATED'
       END AS change_type,
       baseline_date, old_status, status AS new_status
FROM shortages_snapshot
JOIN days USING (snapshot_date)
LEFT JOIN baselines USING (baseline_date, shortage_key)
WHERE baseline_date IS NOT NULL AND change_type IS NOT NULL
