-- uses: day_records
SELECT shortage_key, run_date, status, update_date,
       max(update_date) OVER (
           PARTITION BY shortage_key ORDER BY run_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_known,
       newest_known - update_date AS days_behind
FROM day_records
QUALIFY days_behind > 0
