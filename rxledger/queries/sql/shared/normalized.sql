-- uses: deliveries, date_readings, white_space
WITH typed AS (
    SELECT origin, page_id, pos, fetched_at,
           CASE
               WHEN package_ndc != '' THEN 'ndc:' || package_ndc
               ELSE 'hash:'
                   || sha1(lower(trim(array_to_string(description, '|'), (FROM white_space))))
           END AS shortage_key,
           generic_name, proprietary_name, dosage_form, status, therapeutic_category,
           posted.parsed_date AS initial_posting_date, updated.parsed_date AS update_date,
           changed.parsed_date AS change_date, ended.parsed_date AS discontinued_date,
           update_type, company_name
    FROM deliveries AS d
    LEFT JOIN date_readings AS posted ON posted.raw_text = d.initial_posting_date
    LEFT JOIN date_readings AS updated ON updated.raw_text = d.update_date
    LEFT JOIN date_readings AS changed ON changed.raw_text = d.change_date
    LEFT JOIN date_readings AS ended ON ended.raw_text = d.discontinued_date
),
spelled AS (
    SELECT *, '{' || array_to_string(list_transform(
        [
            ['change_date', change_date::VARCHAR], ['company_name', company_name],
            ['discontinued_date', discontinued_date::VARCHAR], ['dosage_form', dosage_form],
            ['generic_name', generic_name], ['initial_posting_date', initial_posting_date::VARCHAR],
            ['proprietary_name', proprietary_name], ['shortage_key', shortage_key],
            ['status', status], ['therapeutic_category', therapeutic_category],
            ['update_date', update_date::VARCHAR], ['update_type', update_type]
        ],
        lambda member: '"' || member[1] || '": '
            || coalesce('"' || replace(replace(member[2], '\', '\\'), '"', '\"') || '"', 'null')
    ), ', ') || '}' AS content
    FROM typed
)
SELECT * EXCLUDE (content), sha256(array_to_string(list_transform(
    regexp_extract_all(content, '[ -~]+|[^ -~]'),
    lambda piece: CASE
        WHEN unicode(piece) BETWEEN 32 AND 126 THEN piece
        WHEN unicode(piece) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(piece) - 7]
        WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
        ELSE printf(
            '\u%04x\u%04x', 55296 + (unicode(piece) - 65536) // 1024, 56320 + unicode(piece) % 1024
        )
    END
), '')) AS record_hash
FROM spelled
