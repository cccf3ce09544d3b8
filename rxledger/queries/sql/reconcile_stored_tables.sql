-- uses: backfill_change_log
WITH days AS (SELECT DISTINCT snapshot_date AS day FROM shortages_snapshot),
stored (check_name, check_date, item, value) AS (
    SELECT 'snapshot', snapshot_date, shortage_key, record_hash
    FROM shortages_snapshot WHERE snapshot_date = (SELECT max(day) FROM days)
    UNION ALL
    SELECT 'changes', day, shortage_key, change_type
    FROM shortage_changes JOIN days ON change_date = day WHERE day > (SELECT min(day) FROM days)
    UNION ALL
    SELECT 'kpis', day, unnest(['active_shortages', 'resolved_shortages']),
           unnest([active_shortages, resolved_shortages])::TEXT
    FROM daily_kpis JOIN days ON kpi_date = day
),
expected (check_name, check_date, item, value) AS (
    SELECT 'snapshot', day, shortage_key, record_hash
    FROM shortages_clean, (FROM days ORDER BY day DESC LIMIT 1)
    UNION ALL
    SELECT 'changes', * FROM backfill_change_log
    UNION ALL
    SELECT 'kpis', snapshot_date, unnest(['active_shortages', 'resolved_shortages']),
           unnest([count(*) FILTER (status = 'Current'), count(*) FILTER (status = 'Resolved')])::TEXT
    FROM shortages_snapshot GROUP BY snapshot_date
)
SELECT check_name, check_date, item, min(stored.value) AS stored_value,
       min(expected.value) AS expected_value, count(stored.value) AS stored_rows
FROM stored FULL JOIN expected USING (check_name, check_date, item)
GROUP BY ALL
HAVING stored_value IS DISTINCT FROM expected_value OR stored_rows > 1
