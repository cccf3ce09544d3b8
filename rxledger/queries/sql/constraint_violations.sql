-- uses: normalize_records
WITH checked (dataset, key, lacks_value) AS (
    SELECT 'raw_shortages', id::VARCHAR, fetched_at IS NULL OR payload IS NULL FROM raw_shortages
    UNION ALL
    SELECT 'shortages_clean', shortage_key, record_hash IS NULL OR ingested_at IS NULL
    FROM shortages_clean
    UNION ALL
    SELECT 'shortages_snapshot', snapshot_date || shortage_key, record_hash IS NULL
    FROM shortages_snapshot
    UNION ALL
    SELECT 'shortage_changes', id::VARCHAR,
           (change_date || shortage_key || change_type || created_at) IS NULL
    FROM shortage_changes
    UNION ALL
    SELECT 'daily_kpis', kpi_date::VARCHAR,
           new_shortages + active_shortages + resolved_shortages IS NULL OR created_at IS NULL
    FROM daily_kpis
    UNION ALL
    SELECT 'pending_batch', shortage_key, record_hash IS NULL FROM normalize_records
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY dataset, key) AS copy_no FROM checked),
datasets (dataset) AS (
    VALUES ('raw_shortages'), ('shortages_clean'), ('shortages_snapshot'), ('shortage_changes'),
           ('daily_kpis'), ('pending_batch')
)
SELECT dataset, count(copy_no) AS row_count,
       count(copy_no) FILTER (key IS NULL OR lacks_value) AS null_rows,
       count(key) FILTER (copy_no = 2) AS duplicate_keys,
       count(key) FILTER (copy_no > 1) AS surplus_rows,
       null_rows = 0 AND duplicate_keys = 0 AS passed
FROM datasets LEFT JOIN numbered USING (dataset)
GROUP BY dataset
