-- uses: normalized
WITH records AS (
    SELECT DISTINCT *, fetched_at::DATE AS run_date, first(record_hash) OVER (
        PARTITION BY fetched_at::DATE, shortage_key ORDER BY fetched_at DESC, page_id DESC, pos DESC
    ) AS winning_hash
    FROM normalized
    WHERE origin = 'archive'
)
SELECT run_date, shortage_key, count(*) AS record_count,
       count(DISTINCT record_hash) AS version_count,
       count(DISTINCT [status]) AS status_count, winning_hash,
       count(*) FILTER (record_hash != winning_hash) AS overruled_count
FROM records
GROUP BY ALL
HAVING version_count > 1
