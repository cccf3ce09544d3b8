-- uses: saved_filter_matches
SELECT request_id, change_date, change_type, count(DISTINCT shortage_key) AS key_count
FROM shortage_changes JOIN saved_filter_matches USING (shortage_key)
GROUP BY ALL
