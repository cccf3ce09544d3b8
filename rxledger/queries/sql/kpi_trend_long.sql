SELECT kpi_date,
       unnest(['new_shortages', 'active_shortages', 'resolved_shortages']) AS variable,
       unnest([new_shortages, active_shortages, resolved_shortages]) AS value,
       row_number() OVER (ORDER BY kpi_date) AS day_number
FROM daily_kpis
