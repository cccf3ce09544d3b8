WITH parsed AS (
    SELECT *, TRY_CAST(body AS JSON) AS page, page ->> '$.meta.last_updated' AS feed_date
    FROM feed_responses
)
SELECT response_id, requested_at, page_offset,
       if(regexp_full_match(feed_date, '\d{4}-\d\d-\d\d'), TRY_CAST(feed_date AS DATE), NULL)
           AS meta_last_updated,
       coalesce(json_array_length(page, '$.results'), 0)::BIGINT AS element_count,
       CASE
           WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
           WHEN json_type(page) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
           WHEN feed_date IS NOT NULL AND meta_last_updated IS NULL THEN 'bad_meta'
           ELSE 'landed'
       END AS outcome,
       page
FROM parsed
