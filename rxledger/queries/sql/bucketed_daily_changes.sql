-- uses: detect_daily_changes
SELECT * FROM detect_daily_changes WHERE change_date = DATE '2025-03-31'
