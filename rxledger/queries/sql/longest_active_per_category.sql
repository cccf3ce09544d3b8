-- uses: named_shortages
SELECT therapeutic_category,
       row_number() OVER (PARTITION BY therapeutic_category ORDER BY age DESC, shortage_key)
           AS sort_order,
       shortage_key, generic_name, company_name, age AS duration_days
FROM named_shortages
WHERE age IS NOT NULL
QUALIFY sort_order <= 10
