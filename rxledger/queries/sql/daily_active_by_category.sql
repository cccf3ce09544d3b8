-- uses: daily_states
SELECT state_date, therapeutic_category, count(*) AS active_shortages
FROM daily_states
WHERE status = 'Current'
GROUP BY ALL
