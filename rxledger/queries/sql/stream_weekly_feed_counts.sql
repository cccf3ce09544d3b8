WITH spread AS (SELECT *, unnest(range(7))::INTEGER AS days_in FROM feed_records)
SELECT fetched_at::DATE - days_in AS window_start, count(*) AS record_count,
       count(*) FILTER (status = 'Current') AS current_count,
       count(*) FILTER (status = 'Resolved') AS resolved_count,
       count(*) FILTER (package_ndc IS NULL OR package_ndc = '') AS uncoded_count,
       max(fetched_at) AS last_fetched_at
FROM spread
GROUP BY ALL
