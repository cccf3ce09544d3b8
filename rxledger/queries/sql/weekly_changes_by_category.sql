SELECT date_trunc('week', logged.change_date)::DATE AS week_start, therapeutic_category,
       count(DISTINCT shortage_key) FILTER (change_type = 'NEW') AS new_keys,
       count(DISTINCT shortage_key) FILTER (change_type = 'RESOLVED') AS resolved_keys,
       count(DISTINCT shortage_key) FILTER (change_type = 'UPDATED') AS updated_keys,
       count(DISTINCT shortage_key) AS changed_keys
FROM shortage_changes AS logged LEFT JOIN shortages_clean USING (shortage_key)
GROUP BY ALL
