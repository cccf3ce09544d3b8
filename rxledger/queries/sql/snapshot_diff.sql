WITH oldest AS (
    SELECT shortage_key, record_hash AS old_hash, status AS old_status,
           update_date AS old_update_date
    FROM shortages_snapshot
    QUALIFY snapshot_date = min(snapshot_date) OVER ()
)
SELECT shortage_key, old_status, status AS new_status, old_update_date,
       update_date AS new_update_date,
       CASE
           WHEN old_hash IS NULL THEN 'NEW'
           WHEN contains(lower(status), 'resolved') AND old_status IS DISTINCT
           FROM status THEN 'RESOLVED'
           WHEN old_hash != record_hash THEN 'UPDATED'
           ELSE 'UNCHANGED'
       END AS net_change
FROM shortages_snapshot LEFT JOIN oldest USING (shortage_key)
QUALIFY snapshot_date = max(snapshot_date) OVER ()
