-- uses: classified_responses
-- The good responses up to and including the first empty page.
SELECT *
FROM classified_responses
WHERE outcome = 'landed'
QUALIFY page_offset <= coalesce(min(page_offset) FILTER (element_count = 0) OVER (), page_offset)
