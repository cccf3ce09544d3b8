-- uses: supply_edges
WITH RECURSIVE degrees AS (
    SELECT node, count(*) AS degree, count(*) OVER () AS node_count FROM supply_edges GROUP BY node
),
scores (iteration, node, score) AS (
    SELECT 0, node, 1 / node_count FROM degrees
    UNION ALL
    SELECT iteration + 1, neighbour, 0.15 / node_count + 0.85 * sum(score / degree)
    FROM scores JOIN degrees USING (node) JOIN supply_edges USING (node)
    WHERE iteration < 20
    GROUP BY iteration, neighbour, node_count
)
SELECT node[2] AS company, degree AS drug_count, score
FROM scores JOIN degrees USING (node)
WHERE iteration = 20 AND node[1] = 'company'
