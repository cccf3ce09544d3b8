-- uses: supply_edges
WITH RECURSIVE reached (node, source) AS (
    SELECT node, node[2] FROM supply_edges WHERE node[1] = 'company'
    UNION
    SELECT neighbour, source FROM reached JOIN supply_edges USING (node)
    WHERE neighbour > ['company', source]
),
labelled AS (
    SELECT node[1] AS node_type, node[2] AS name, min(source) AS component
    FROM reached GROUP BY node
)
SELECT *, count(*) FILTER (node_type = 'company') OVER (PARTITION BY component) AS company_count,
       count(*) FILTER (node_type = 'drug') OVER (PARTITION BY component) AS drug_count
FROM labelled
