WITH labelled AS (
    SELECT *, list_transform(
        [avg_active_duration_days, median_active_duration_days],
        lambda age: coalesce(format('{:,.1f} days ({:.1f} yrs)', age, age / 365.25), '—')
    ) AS texts
    FROM daily_kpis
    QUALIFY kpi_date = max(kpi_date) OVER ()
)
SELECT * EXCLUDE (created_at, texts), texts[1] AS avg_label, texts[2] AS median_label FROM labelled
