-- uses: daily_states
WITH compared AS (
    SELECT *, if(status = 'Current', state_date - initial_posting_date, NULL) AS age,
           CASE
               WHEN lag(state_date) OVER in_time IS DISTINCT FROM state_date - 1 THEN 'NEW'
               WHEN contains(lower(status), 'resolved')
                   AND lag(status) OVER in_time IS DISTINCT FROM status THEN 'RESOLVED'
               WHEN lag(record_hash) OVER in_time != record_hash THEN 'UPDATED'
           END AS change_type
    FROM daily_states
    WHERE state_date IN (SELECT fetched_at::DATE FROM feed_records)
    WINDOW in_time AS (PARTITION BY shortage_key ORDER BY state_date)
)
SELECT state_date AS kpi_date,
       coalesce(nullif(count(*) FILTER (change_type = 'NEW'), 0),
                count(*) FILTER (run_date = state_date))
           AS new_shortages,
       count(*) FILTER (status = 'Current') AS active_shortages,
       count(*) FILTER (status = 'Resolved') AS resolved_shortages,
       avg(age) FILTER (age >= 0) AS avg_active_duration_days,
       median(age) FILTER (age >= 0) AS median_active_duration_days,
       count(*) AS snapshot_rows,
       count(*) FILTER (change_type = 'NEW') AS new_changes,
       count(*) FILTER (change_type = 'RESOLVED') AS resolved_changes,
       count(*) FILTER (change_type = 'UPDATED') AS updated_changes
FROM compared
GROUP BY state_date
