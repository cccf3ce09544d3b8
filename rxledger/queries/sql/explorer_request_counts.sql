-- uses: saved_filter_matches
SELECT request_id, count(shortage_key) AS match_count, least(match_count, 500) AS shown_count,
       first(shortage_key ORDER BY ingested_at DESC, shortage_key) AS top_key
FROM explorer_requests LEFT JOIN saved_filter_matches USING (request_id)
GROUP BY request_id
