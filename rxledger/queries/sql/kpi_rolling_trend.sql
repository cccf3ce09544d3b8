WITH days AS (
    SELECT unnest(generate_series(min(kpi_date), max(kpi_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily_kpis
)
SELECT day AS kpi_date, day != k.kpi_date AS is_filled,
       if(day = k.kpi_date, k.new_shortages, NULL) AS new_shortages, active_shortages,
       avg(active_shortages) OVER (ORDER BY day ROWS 6 PRECEDING) AS active_avg_7d,
       active_shortages - lag(active_shortages, 7) OVER (ORDER BY day) AS active_change_7d
FROM days ASOF JOIN daily_kpis AS k ON day >= k.kpi_date
