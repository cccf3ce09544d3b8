SELECT status, count(*) AS shortage_count,
       row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST) AS sort_order
FROM shortages_clean
GROUP BY status
