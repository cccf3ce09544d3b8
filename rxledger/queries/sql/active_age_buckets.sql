-- uses: named_shortages
SELECT dosage_form,
       count(*) FILTER (age <= 30) AS days_0_30,
       count(*) FILTER (age BETWEEN 31 AND 90) AS days_31_90,
       count(*) FILTER (age BETWEEN 91 AND 365) AS days_91_365,
       count(*) FILTER (age BETWEEN 366 AND 1095) AS days_366_1095,
       count(*) FILTER (age > 1095) AS days_over_1095,
       count(*) FILTER (age IS NULL) AS no_age,
       count(*) AS active_shortages
FROM named_shortages
WHERE active
GROUP BY dosage_form
