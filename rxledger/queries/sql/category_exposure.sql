-- uses: day_records
WITH latest AS (
    SELECT shortage_key, page_id, pos FROM day_records
    QUALIFY run_date = max(run_date) OVER (PARTITION BY shortage_key)
),
listed AS (
    SELECT DISTINCT shortage_key, status = 'Current' AS active, therapeutic_category[1] AS main,
           unnest(therapeutic_category) AS category
    FROM latest JOIN feed_records USING (page_id, pos)
)
SELECT category AS therapeutic_category, count(*) AS shortage_count,
       count(*) FILTER (active) AS active_shortages,
       count(*) FILTER (active AND category = main) AS active_as_primary,
       active_shortages - active_as_primary AS active_as_secondary
FROM listed
WHERE category IS NOT NULL
GROUP BY category
