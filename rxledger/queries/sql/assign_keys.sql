-- uses: normalized
SELECT page_id, pos, shortage_key FROM normalized WHERE origin = 'raw'
