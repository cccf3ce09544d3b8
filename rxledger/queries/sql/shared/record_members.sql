-- uses: page_elements
-- Every top-level member of every record in the raw log.
WITH members AS (
    SELECT page_id, pos, fetched_at, unnest(json_keys(element)) AS member_name,
           unnest(json_extract(element, '$.*')) AS member
    FROM page_elements
    WHERE origin = 'raw' AND json_type(element) = 'OBJECT'
)
SELECT *,
       CASE
           WHEN json_type(member) = 'VARCHAR' THEN 'string'
           WHEN json_type(member) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(json_type(member))
       END AS json_type,
       member_name IN (
           'package_ndc', 'generic_name', 'proprietary_name', 'dosage_form', 'status',
           'therapeutic_category', 'initial_posting_date', 'update_date', 'change_date',
           'discontinued_date', 'update_type', 'company_name'
       ) AS is_known
FROM members
