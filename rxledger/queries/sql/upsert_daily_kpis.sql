-- uses: named_shortages
WITH logged AS (
    SELECT count(*) FROM shortage_changes
    WHERE change_date = DATE '2025-03-31' AND change_type = 'NEW'
)
SELECT * FROM daily_kpis WHERE kpi_date != DATE '2025-03-31'
UNION ALL
SELECT DATE '2025-03-31',
       coalesce(nullif((FROM logged), 0), count(*) FILTER (ingested_at::DATE = DATE '2025-03-31')),
       count(*) FILTER (active), count(*) FILTER (status = 'Resolved'), avg(age), median(age),
       TIMESTAMP '2025-03-31 23:00:00'
FROM named_shortages
