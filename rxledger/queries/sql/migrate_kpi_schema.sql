SELECT * FROM daily_kpis
UNION ALL BY NAME
SELECT * FROM daily_kpis_legacy ANTI JOIN daily_kpis USING (kpi_date)
