SELECT company_name, count(*) AS change_count, count(DISTINCT shortage_key) AS key_count,
       max(logged.change_date) AS last_change_date
FROM shortage_changes AS logged JOIN shortages_clean USING (shortage_key)
WHERE change_type = 'RESOLVED' AND logged.change_date <= DATE '2025-03-31'
GROUP BY company_name
