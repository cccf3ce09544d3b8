-- uses: named_shortages
WITH names AS (
    SELECT drug, count(*) AS row_count, string_split(drug, '') AS letters
    FROM named_shortages
    WHERE drug IS NOT NULL
    GROUP BY drug
),
-- DuckDB counts edits in bytes, so each pair is first respelled in an ASCII alphabet of its own.
pairs AS (
    SELECT a.drug AS name_a, b.drug AS name_b, a.row_count AS rows_a, b.row_count AS rows_b,
           array_to_string(list_distinct(a.letters || b.letters), '') AS alphabet,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) AS codes (code)) AS ascii
    FROM names AS a JOIN names AS b ON a.drug < b.drug AND abs(len(a.letters) - len(b.letters)) <= 2
)
SELECT name_a, name_b,
       levenshtein(translate(name_a, alphabet, ascii), translate(name_b, alphabet, ascii))::INTEGER
           AS distance,
       rows_a, rows_b
FROM pairs
WHERE distance <= 2
