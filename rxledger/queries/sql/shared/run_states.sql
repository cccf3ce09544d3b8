-- uses: runs, normalized
-- The clean table after each run.
WITH loads AS (
    SELECT n.*, run_date AS load_date, run_time AS ingested_at
    FROM normalized AS n
    JOIN runs ON runs.origin = n.origin AND (n.origin = 'fetch' OR run_date = fetched_at::DATE)
),
candidates AS (
    SELECT run_date, loads.* FROM runs JOIN loads USING (origin) WHERE load_date <= run_date
    UNION ALL BY NAME
    SELECT *,
           unnest((SELECT list({'origin': origin, 'run_date': run_date}) FROM runs), max_depth := 2)
    FROM shortages_clean
)
SELECT *
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY origin, run_date, shortage_key
    ORDER BY fetched_at DESC NULLS LAST, page_id DESC, pos DESC
) = 1
