-- uses: run_states
-- All snapshots after the runs of each origin ('stored' has none), compared with the day before.
WITH candidates AS (
    SELECT origin, run_date, shortage_key, record_hash, status, 1 AS priority FROM run_states
    UNION ALL
    SELECT unnest(['raw', 'fetch', 'stored']), snapshot_date, shortage_key, record_hash, status, 2
    FROM shortages_snapshot
),
taken AS (
    SELECT * FROM candidates
    QUALIFY priority = min(priority) OVER (PARTITION BY origin, run_date, shortage_key)
)
SELECT origin, run_date, shortage_key, record_hash,
       CASE
           WHEN lag(run_date) OVER in_time IS DISTINCT FROM run_date - 1 THEN 'NEW'
           WHEN contains(lower(status), 'resolved')
               AND lag(status) OVER in_time IS DISTINCT FROM status THEN 'RESOLVED'
           WHEN lag(record_hash) OVER in_time != record_hash THEN 'UPDATED'
       END AS change_type
FROM taken
WINDOW in_time AS (PARTITION BY origin, shortage_key ORDER BY run_date)
