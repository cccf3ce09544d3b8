-- uses: runs, run_states
WITH candidates AS (
    SELECT run_date, shortage_key, record_hash, status, 1 AS priority
    FROM run_states
    WHERE origin = 'raw'
    UNION ALL
    SELECT snapshot_date, shortage_key, record_hash, status, 2 FROM shortages_snapshot
),
taken AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS snapshot_no
    FROM candidates
    QUALIFY priority = min(priority) OVER (PARTITION BY run_date, shortage_key)
),
compared AS (
    SELECT run_date AS change_date, shortage_key,
           CASE
               WHEN lag(snapshot_no) OVER in_time IS DISTINCT FROM snapshot_no - 1 THEN 'NEW'
               WHEN contains(lower(status), 'resolved')
                   AND lag(status) OVER in_time IS DISTINCT FROM status THEN 'RESOLVED'
               WHEN lag(record_hash) OVER in_time != record_hash THEN 'UPDATED'
           END AS change_type
    FROM taken
    WINDOW in_time AS (PARTITION BY shortage_key ORDER BY run_date)
)
SELECT *
FROM compared
WHERE change_type IS NOT NULL AND change_date IN (SELECT run_date FROM runs WHERE origin = 'raw')
