-- uses: normalized
SELECT DISTINCT * EXCLUDE (origin, page_id, pos, fetched_at)
FROM normalized WHERE origin = 'archive'
