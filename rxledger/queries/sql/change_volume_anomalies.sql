WITH updates AS (
    SELECT logged.change_date, therapeutic_category
    FROM shortage_changes AS logged LEFT JOIN shortages_clean USING (shortage_key)
    WHERE change_type = 'UPDATED'
),
cells AS (
    SELECT unnest((SELECT list(DISTINCT change_date) FROM shortage_changes)) AS change_date,
           therapeutic_category, 0 AS counted
    FROM (SELECT DISTINCT therapeutic_category FROM updates)
    UNION ALL
    SELECT *, 1 FROM updates
),
grid AS (
    SELECT change_date, therapeutic_category, sum(counted)::BIGINT AS update_count
    FROM cells GROUP BY ALL
)
SELECT *, avg(update_count) OVER baseline AS baseline_mean,
       stddev_samp(update_count) OVER baseline AS baseline_sd,
       update_count >= 5 AND update_count > baseline_mean + 3 * baseline_sd AS is_spike
FROM grid
WINDOW baseline AS (
    PARTITION BY therapeutic_category ORDER BY change_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER baseline = 28
