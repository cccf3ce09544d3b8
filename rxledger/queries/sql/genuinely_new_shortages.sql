WITH logged AS (
    SELECT *, change_date = min(change_date) OVER (PARTITION BY shortage_key) AS is_first
    FROM shortage_changes
)
SELECT change_date,
       count(DISTINCT shortage_key) FILTER (change_type = 'NEW' AND is_first) AS first_time_keys,
       count(DISTINCT shortage_key) FILTER (change_type = 'NEW' AND NOT is_first) AS relisted_keys,
       new_shortages AS reported_new
FROM logged LEFT JOIN daily_kpis ON kpi_date = change_date
GROUP BY ALL
