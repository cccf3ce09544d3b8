-- uses: white_space
-- The clean table with canonical names, and the age of active shortages on the report day.
SELECT *,
       nullif(lower(trim(company_name, (FROM white_space))), '') AS company,
       nullif(lower(trim(generic_name, (FROM white_space))), '') AS drug,
       nullif(lower(trim(dosage_form, (FROM white_space))), '') AS form,
       status IS NOT DISTINCT FROM 'Current' AS active,
       CASE
           WHEN status = 'Current' AND initial_posting_date <= DATE '2025-03-31'
           THEN DATE '2025-03-31' - initial_posting_date
       END AS age
FROM shortages_clean
