-- uses: normalized, white_space
WITH RECURSIVE described AS (
    SELECT DISTINCT shortage_key, initial_posting_date AS posted,
           nullif(lower(trim(generic_name, (FROM white_space))), '') AS drug,
           lower(trim(coalesce(dosage_form, ''), (FROM white_space))) AS form,
           nullif(lower(trim(company_name, (FROM white_space))), '') AS company
    FROM normalized
    WHERE origin = 'archive'
),
links AS (
    SELECT DISTINCT a.shortage_key, b.shortage_key AS linked_key
    FROM described AS a JOIN described AS b USING (drug, form, company, posted)
),
reached (shortage_key, source) AS (
    SELECT shortage_key, shortage_key FROM described
    UNION
    SELECT linked_key, source FROM reached JOIN links USING (shortage_key)
)
SELECT shortage_key, min(source) AS group_key,
       count(*) OVER (PARTITION BY min(source)) AS group_size
FROM reached
GROUP BY shortage_key
