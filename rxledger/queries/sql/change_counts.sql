SELECT change_date, change_type, count(*) AS change_count,
       row_number() OVER (ORDER BY change_type) AS sort_order
FROM shortage_changes
WHERE change_date = (SELECT max(change_date) FROM shortage_changes)
GROUP BY change_date, change_type
