WITH traces (run_date, stage) AS (
    SELECT fetched_at::DATE, 'raw' FROM raw_shortages
    UNION ALL SELECT snapshot_date, 'snapshot' FROM shortages_snapshot
    UNION ALL SELECT change_date, 'change' FROM shortage_changes
    UNION ALL SELECT kpi_date, 'kpi' FROM daily_kpis
),
days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM traces
)
SELECT run_date, count(*) FILTER (stage = 'raw') AS raw_pages,
       count(*) FILTER (stage = 'snapshot') AS snapshot_rows,
       count(*) FILTER (stage = 'change') AS change_rows,
       count(*) FILTER (stage = 'kpi') > 0 AS has_kpis,
       snapshot_rows > 0 AND run_date - 1 NOT IN (SELECT snapshot_date FROM shortages_snapshot)
           AS baseline_missing
FROM days LEFT JOIN traces USING (run_date)
GROUP BY run_date
