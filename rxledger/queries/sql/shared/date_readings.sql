-- uses: deliveries, white_space
-- Every text found in a date field, with the day that it stands for.
WITH texts AS (
    SELECT DISTINCT
        unnest([initial_posting_date, update_date, change_date, discontinued_date]) AS raw_text
    FROM deliveries
),
stripped AS (SELECT raw_text, lower(trim(raw_text, (FROM white_space))) AS text FROM texts)
SELECT raw_text,
       CASE
           WHEN regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
           WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
           WHEN regexp_full_match(text, '[a-z]+ \d{1,2}, \d{4}')
               THEN try_strptime(text, '%B %d, %Y')
           WHEN regexp_full_match(text, '(?s)\d{4}-\d\d-\d\d([t ].*)?')
               THEN try_strptime(text[:10], '%Y-%m-%d')
       END::DATE AS parsed_date,
       text != '' AND parsed_date IS NULL AS failed
FROM stripped
WHERE raw_text IS NOT NULL
