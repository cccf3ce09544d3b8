-- uses: normalized
SELECT * EXCLUDE (origin) FROM normalized WHERE origin = 'raw'
