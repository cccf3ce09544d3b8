-- uses: runs, run_states, run_snapshots
WITH aged AS (
    SELECT *, if(status = 'Current', run_date - initial_posting_date, NULL) AS age FROM run_states
),
standing AS (
    SELECT origin, run_date,
           count(*) FILTER (ingested_at::DATE = run_date) AS loaded,
           count(*) FILTER (status = 'Current') AS active,
           count(*) FILTER (status = 'Resolved') AS resolved,
           avg(age) FILTER (age >= 0) AS mean_age,
           median(age) FILTER (age >= 0) AS median_age
    FROM aged
    GROUP BY ALL
),
volumes AS (
    SELECT origin, run_date, count(shortage_key) AS snapshot_rows,
           count(*) FILTER (change_type = 'NEW') AS new_changes,
           count(*) FILTER (change_type = 'RESOLVED') AS resolved_changes,
           count(*) FILTER (change_type = 'UPDATED') AS updated_changes
    FROM runs LEFT JOIN run_snapshots USING (origin, run_date)
    GROUP BY ALL
)
SELECT origin, run_date AS kpi_date, coalesce(nullif(new_changes, 0), loaded, 0) AS new_shortages,
       coalesce(active, 0) AS active_shortages, coalesce(resolved, 0) AS resolved_shortages,
       mean_age AS avg_active_duration_days, median_age AS median_active_duration_days,
       snapshot_rows, new_changes, resolved_changes, updated_changes
FROM volumes LEFT JOIN standing USING (origin, run_date)
