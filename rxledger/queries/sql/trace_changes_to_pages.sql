-- uses: stream_restart_changes, normalized
WITH candidates AS (
    SELECT c.*, fetched_at::DATE AS fetch_date,
           {'fetched_at': fetched_at, 'page_id': page_id, 'pos': pos} AS place
    FROM stream_restart_changes AS c
    LEFT JOIN (FROM normalized WHERE origin = 'raw') USING (shortage_key)
),
traced AS (
    SELECT change_date, shortage_key, change_type,
           max(place) FILTER (fetch_date <= change_date) AS latest,
           max(place) FILTER (fetch_date < change_date) AS previous,
           count(*) FILTER (fetch_date = change_date) AS delivered_count
    FROM candidates
    GROUP BY ALL
)
SELECT change_date, shortage_key, change_type, latest.page_id, latest.pos, latest.fetched_at,
       previous.page_id AS previous_page_id, previous.pos AS previous_pos, delivered_count
FROM traced
