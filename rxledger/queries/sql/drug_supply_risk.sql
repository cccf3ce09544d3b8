-- uses: named_shortages
SELECT drug, form, count(*) AS package_count, count(*) FILTER (active) AS active_packages,
       count(DISTINCT company) AS supplier_count,
       count(DISTINCT company) FILTER (active) AS affected_suppliers,
       count(DISTINCT company) FILTER (active OR status = 'Resolved') - affected_suppliers
           AS recovered_suppliers,
       CASE
           WHEN supplier_count = 0 THEN 'unknown'
           WHEN supplier_count = 1 THEN 'sole_source'
           WHEN recovered_suppliers = 0 THEN 'no_alternative'
           ELSE 'has_alternative'
       END AS risk
FROM named_shortages
WHERE drug IS NOT NULL
GROUP BY drug, form
HAVING active_packages > 0
