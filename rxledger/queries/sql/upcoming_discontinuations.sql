-- uses: named_shortages
WITH dated AS (SELECT *, discontinued_date - DATE '2025-03-31' AS days_left FROM named_shortages)
SELECT drug, form, count(*) FILTER (days_left BETWEEN 1 AND 180) AS ending_packages,
       min(discontinued_date) FILTER (days_left > 0) AS first_end_date,
       count(DISTINCT company) FILTER (days_left IS NULL OR days_left > 180) AS remaining_suppliers
FROM dated
WHERE drug IS NOT NULL
GROUP BY ALL
HAVING ending_packages > 0
