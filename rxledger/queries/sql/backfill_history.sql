-- uses: run_summaries
SELECT * EXCLUDE (origin) FROM run_summaries WHERE origin = 'raw'
