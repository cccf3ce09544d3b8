-- uses: named_shortages
-- The network of active shortages, each edge in both directions. Companies sort before drugs.
WITH pairs AS (
    SELECT DISTINCT ['company', company] AS a, ['drug', drug] AS b
    FROM named_shortages
    WHERE active AND company IS NOT NULL AND drug IS NOT NULL
)
SELECT a AS node, b AS neighbour FROM pairs UNION ALL SELECT b, a FROM pairs
