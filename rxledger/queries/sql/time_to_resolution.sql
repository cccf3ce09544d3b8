-- uses: shortage_episodes
WITH flagged AS (
    SELECT *, episode_no < max(episode_no) OVER (PARTITION BY shortage_key) AS reopened
    FROM shortage_episodes
)
SELECT therapeutic_category, count(*) AS episode_count, avg(duration_days) AS avg_days,
       quantile_cont(duration_days, 0.5) AS median_days,
       quantile_cont(duration_days, 0.9) AS p90_days,
       count(*) FILTER (reopened) AS reopened_count
FROM flagged
WHERE end_status = 'Resolved'
GROUP BY ALL
