-- uses: deliveries
SELECT * EXCLUDE (origin, description) FROM deliveries WHERE origin = 'raw'
