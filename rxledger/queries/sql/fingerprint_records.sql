-- uses: normalized
SELECT DISTINCT page_id, pos, shortage_key, record_hash FROM normalized WHERE origin = 'archive'
