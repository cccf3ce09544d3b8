SELECT change_date, row_number() OVER (ORDER BY change_date DESC) AS sort_order
FROM shortage_changes
GROUP BY change_date
