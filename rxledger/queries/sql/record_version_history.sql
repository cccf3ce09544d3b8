-- uses: day_records
WITH starts AS (
    SELECT shortage_key, run_date AS valid_from, record_hash, status
    FROM day_records
    QUALIFY record_hash IS DISTINCT FROM
        lag(record_hash) OVER (PARTITION BY shortage_key ORDER BY run_date)
),
ranges AS (
    SELECT *, row_number() OVER in_time AS version_no, lead(valid_from) OVER in_time AS valid_to
    FROM starts
    WINDOW in_time AS (PARTITION BY shortage_key ORDER BY valid_from)
)
SELECT shortage_key, version_no, valid_from, valid_to, max(run_date) AS last_seen,
       count(*) AS days_seen, ranges.record_hash, ranges.status
FROM ranges JOIN day_records USING (shortage_key)
WHERE run_date >= valid_from AND run_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
