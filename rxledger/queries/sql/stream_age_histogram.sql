-- uses: run_states
SELECT run_date AS kpi_date,
       if(initial_posting_date <= run_date, run_date - initial_posting_date, NULL) AS age_days,
       count(*) AS active_shortages
FROM run_states
WHERE origin = 'raw' AND status = 'Current'
GROUP BY ALL
