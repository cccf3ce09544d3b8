-- uses: fetched_pages
-- The elements of the pages in the raw log, and of those in the recorded fetch.
WITH all_pages AS (
    SELECT 'raw' AS origin, id, fetched_at, TRY_CAST(payload AS JSON) AS page FROM raw_shortages
    UNION ALL
    SELECT 'fetch', response_id, requested_at, page FROM fetched_pages
),
listed AS (
    SELECT origin, id, fetched_at, json_extract(page, '$.results[*]') AS elements
    FROM all_pages
    WHERE json_type(page, '$.results') = 'ARRAY'
)
SELECT origin, id AS page_id, (generate_subscripts(elements, 1) - 1)::INTEGER AS pos, fetched_at,
       unnest(elements) AS element
FROM listed
