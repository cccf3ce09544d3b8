SELECT * FROM shortages_clean
WHERE status IN ('Current', 'Resolved') AND dosage_form IN ('Injection', 'Tablet', 'Capsule')
  AND lower(generic_name) LIKE '%o_e%'
