-- uses: run_states, run_snapshots
SELECT shortage_key, status, c.record_hash, ingested_at, s.record_hash AS snapshot_hash, change_type
FROM run_states AS c JOIN run_snapshots AS s USING (origin, run_date, shortage_key)
WHERE origin = 'fetch'
