-- uses: assign_keys
SELECT shortage_key, generic_name, company_name, ingested_at::DATE AS last_seen,
       (SELECT max(fetched_at)::DATE FROM raw_shortages) - last_seen AS days_unseen
FROM shortages_clean ANTI JOIN assign_keys USING (shortage_key)
WHERE status = 'Current'
