-- uses: page_metadata
SELECT run_date, count(*) AS page_count, sum(record_count)::BIGINT AS record_count,
       count(*) FILTER (record_count = 0) AS empty_pages,
       count(*) FILTER (page_offset IS NULL) AS unplaced_pages,
       count(page_offset) - count(DISTINCT page_offset) AS repeated_pages,
       coalesce(max(page_offset) // 100 + 1 - count(DISTINCT page_offset), 0) AS missing_offsets,
       run_date - max(meta_last_updated) AS feed_lag_days
FROM page_metadata
GROUP BY run_date
