-- uses: run_summaries, fetched_pages, deliveries
SELECT kpi_date, new_shortages, active_shortages, resolved_shortages, avg_active_duration_days,
       median_active_duration_days,
       (SELECT count(*) FROM fetched_pages) AS pages_landed,
       (SELECT count(*) FROM deliveries WHERE origin = 'fetch') AS records_loaded,
       snapshot_rows, new_changes, resolved_changes, updated_changes
FROM run_summaries
WHERE origin = 'fetch'
