SELECT max(fetched_at) AS last_refreshed, count(*) AS raw_pages FROM raw_shortages
