WITH menu (filter_name, option_value) AS (
    SELECT 'status', status FROM shortages_clean
    UNION
    SELECT 'dosage_form', dosage_form FROM shortages_clean
)
SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS sort_order,
       filter_name = 'status' AND option_value = 'Current' AS is_default
FROM menu
WHERE option_value IS NOT NULL
