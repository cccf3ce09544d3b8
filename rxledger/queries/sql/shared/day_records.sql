-- uses: normalized
-- Each key's last archived record of each day.
SELECT *, fetched_at::DATE AS run_date
FROM normalized
WHERE origin = 'archive'
QUALIFY row_number() OVER (
    PARTITION BY shortage_key, fetched_at::DATE ORDER BY fetched_at DESC, page_id DESC, pos DESC
) = 1
