-- uses: classified_responses
SELECT response_id, outcome, if(outcome = 'landed', meta_last_updated, NULL) AS meta_last_updated,
       if(outcome = 'landed', element_count, NULL) AS element_count
FROM classified_responses
