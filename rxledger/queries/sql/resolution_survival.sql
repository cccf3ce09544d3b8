-- uses: shortage_episodes
WITH steps AS (
    SELECT DISTINCT therapeutic_category, duration_days,
           count(*) OVER (PARTITION BY therapeutic_category ORDER BY duration_days DESC) AS at_risk,
           count(*) FILTER (end_status = 'Resolved')
               OVER (PARTITION BY therapeutic_category, duration_days) AS resolved_count
    FROM shortage_episodes
)
SELECT *, product(1 - resolved_count / at_risk)
              OVER (PARTITION BY therapeutic_category ORDER BY duration_days) AS survival
FROM steps
WHERE resolved_count > 0
