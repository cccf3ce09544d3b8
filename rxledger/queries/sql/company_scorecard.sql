-- uses: named_shortages
WITH resolutions AS (
    SELECT shortage_key FROM shortage_changes
    WHERE change_type = 'RESOLVED' AND DATE '2025-03-31' - change_date BETWEEN 0 AND 89
)
SELECT company, count(*) AS shortage_count, count(*) FILTER (active) AS active_shortages,
       count(DISTINCT drug) FILTER (active) AS active_drugs,
       median(age) AS median_active_duration_days,
       active_shortages / nullif((SELECT count(*) FROM named_shortages WHERE active), 0)
           AS active_share,
       count(*) FILTER (shortage_key IN (FROM resolutions)) AS recently_resolved
FROM named_shortages
GROUP BY company
