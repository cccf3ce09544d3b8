-- uses: refresh_status, latest_kpi_cards, kpi_trend_long, change_dates, change_counts, filter_options, explorer_top, status_counts
WITH panels (panel, row_count, total) AS (
    SELECT 'refresh_status', count(*), sum(raw_pages) FROM refresh_status
    UNION ALL SELECT 'latest_kpi_cards', count(*), sum(active_shortages) FROM latest_kpi_cards
    UNION ALL SELECT 'kpi_trend_long', count(*), sum(value) FROM kpi_trend_long
    UNION ALL SELECT 'change_dates', count(*), NULL FROM change_dates
    UNION ALL SELECT 'change_counts', count(*), coalesce(sum(change_count), 0) FROM change_counts
    UNION ALL SELECT 'filter_options', count(*), NULL FROM filter_options
    UNION ALL SELECT 'explorer_top', count(*), NULL FROM explorer_top
    UNION ALL SELECT 'status_counts', count(*), coalesce(sum(shortage_count), 0) FROM status_counts
)
SELECT panel, row_count, total::BIGINT AS total
FROM panels
WHERE panel = 'refresh_status' OR EXISTS (FROM daily_kpis)
