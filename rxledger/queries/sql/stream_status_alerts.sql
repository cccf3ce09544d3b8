-- uses: shortage_episodes
WITH alerts (shortage_key, alert_date, alert, status) AS (
    SELECT shortage_key, start_date, if(episode_no = 1, 'OPENED', 'REOPENED'), 'Current'
    FROM shortage_episodes
    UNION ALL
    SELECT shortage_key, end_date, 'CLOSED', end_status
    FROM shortage_episodes WHERE end_date IS NOT NULL
)
SELECT *, alert_date - lag(alert_date) OVER (PARTITION BY shortage_key ORDER BY alert_date)
              AS days_since_previous
FROM alerts
