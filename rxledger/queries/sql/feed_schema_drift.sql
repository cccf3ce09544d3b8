-- uses: record_members
SELECT member_name, json_type, count(*) AS record_count, min(fetched_at)::DATE AS first_seen,
       max(fetched_at)::DATE AS last_seen, is_known
FROM record_members
GROUP BY ALL
