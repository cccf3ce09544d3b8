-- uses: classified_responses
SELECT page_offset, count(*) AS tries,
       count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'bad_body') AS bad_body,
       count(*) FILTER (outcome = 'bad_meta') AS bad_meta,
       count(*) FILTER (outcome = 'landed') AS landed,
       date_sub('second', min(requested_at), min(requested_at) FILTER (outcome = 'landed'))
           AS delay_seconds
FROM classified_responses
GROUP BY page_offset
