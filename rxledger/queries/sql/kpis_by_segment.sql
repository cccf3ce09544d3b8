-- uses: named_shortages
SELECT ['category_form', 'category', 'form', 'total'][grouping(therapeutic_category,
         dosage_form) + 1]
           AS level,
       therapeutic_category, dosage_form, count(*) AS shortage_count,
       count(*) FILTER (active) AS active_shortages,
       count(*) FILTER (status = 'Resolved') AS resolved_shortages,
       avg(age) AS avg_active_duration_days, median(age) AS median_active_duration_days
FROM named_shortages
GROUP BY CUBE (therapeutic_category, dosage_form)
