-- uses: white_space
WITH filters AS (
    SELECT request_id,
           coalesce(
               statuses,
               (SELECT list(DISTINCT status) FROM shortages_clean WHERE status = 'Current'),
               []
           ) AS statuses,
           coalesce(dosage_forms, []) AS dosage_forms,
           lower(trim(coalesce(search_text, ''), (FROM white_space))) AS search
    FROM explorer_requests
)
SELECT request_id, shortage_key, ingested_at
FROM filters
JOIN shortages_clean
  ON (len(statuses) = 0 OR list_contains(statuses, status))
 AND (len(dosage_forms) = 0 OR list_contains(dosage_forms, dosage_form))
 AND (search = '' OR lower(generic_name) LIKE '%' || search || '%' ESCAPE '\')
