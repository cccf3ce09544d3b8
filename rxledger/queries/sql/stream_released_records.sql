-- uses: normalized, deliveries, classified_responses
-- A fetch is whole if it met an empty page, or if the last offset asked for got a good answer.
WITH verdict AS (
    SELECT bool_or(outcome = 'landed' AND element_count = 0)
           OR max(page_offset) = max(page_offset) FILTER (outcome = 'landed') AS is_whole
    FROM classified_responses
)
SELECT d.pos, d.fetched_at, n.shortage_key,
       d.* EXCLUDE (origin, page_id, pos, fetched_at, description)
FROM deliveries AS d
JOIN normalized AS n USING (origin, page_id, pos)
WHERE origin = 'raw' OR (origin = 'fetch' AND (FROM verdict))
