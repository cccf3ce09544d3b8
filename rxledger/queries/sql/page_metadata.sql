-- uses: explode_results
WITH parsed AS (
    SELECT id, fetched_at, meta_last_updated, TRY_CAST(payload AS JSON) AS page,
           page ->> '$.meta.last_updated' AS stated, page -> '$.meta.skip' AS skip_json,
           if(json_type(skip_json) LIKE '%BIGINT', TRY_CAST(skip_json AS BIGINT), NULL) AS skipped
    FROM raw_shortages
)
SELECT id AS page_id, fetched_at::DATE AS run_date, meta_last_updated,
       if(regexp_full_match(stated, '\d{4}-\d\d-\d\d'), TRY_CAST(stated AS DATE), NULL)
           AS feed_date,
       (SELECT count(*) FROM explode_results AS r WHERE r.page_id = id) AS record_count,
       if(skipped >= 0 AND skipped % 100 = 0, skipped, NULL) AS page_offset
FROM parsed
