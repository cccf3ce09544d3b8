-- uses: page_elements
-- The records of all pages and of the archive, as text, with the description that keys them.
SELECT origin, page_id, pos, fetched_at,
       element ->> 'package_ndc' AS package_ndc,
       element ->> 'generic_name' AS generic_name,
       element ->> 'proprietary_name' AS proprietary_name,
       element ->> 'dosage_form' AS dosage_form,
       element ->> 'status' AS status,
       CASE json_type(element, '$.therapeutic_category')
           WHEN 'ARRAY' THEN element ->> '$.therapeutic_category[0]'
           ELSE element ->> 'therapeutic_category'
       END AS therapeutic_category,
       element ->> 'initial_posting_date' AS initial_posting_date,
       element ->> 'update_date' AS update_date,
       element ->> 'change_date' AS change_date,
       element ->> 'discontinued_date' AS discontinued_date,
       element ->> 'update_type' AS update_type,
       element ->> 'company_name' AS company_name,
       list_transform(
           ['generic_name', 'dosage_form', 'initial_posting_date', 'company_name'],
           lambda name: if(json_exists(element, name), coalesce(element ->> name, 'none'), '')
       ) AS description
FROM page_elements
WHERE json_type(element) = 'OBJECT'
UNION ALL BY NAME
SELECT 'archive' AS origin, * REPLACE (therapeutic_category[1] AS therapeutic_category),
       list_transform(
           [generic_name, dosage_form, initial_posting_date, company_name],
           lambda part: coalesce(part, '')
       ) AS description
FROM feed_records
