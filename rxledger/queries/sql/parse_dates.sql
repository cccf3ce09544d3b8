-- uses: date_readings
WITH texts AS (
    UNPIVOT feed_records ON initial_posting_date, update_date, change_date, discontinued_date
    INTO NAME field VALUE raw_text
)
SELECT field, raw_text, parsed_date, failed, count(*) AS value_count
FROM texts JOIN date_readings USING (raw_text)
GROUP BY ALL
