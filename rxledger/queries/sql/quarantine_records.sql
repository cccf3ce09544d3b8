-- uses: page_elements, explode_results, record_members, date_readings
SELECT page_id, pos, 'not_object' AS reason
FROM page_elements
WHERE origin = 'raw' AND json_type(element) IS DISTINCT FROM 'OBJECT'
UNION
SELECT page_id, pos, 'no_identity'
FROM explode_results
WHERE coalesce(package_ndc, '') = '' AND coalesce(generic_name, '') = ''
UNION
SELECT page_id, pos, 'wrong_type'
FROM record_members
WHERE is_known AND json_type NOT IN ('string', 'null') AND NOT (
    member_name = 'therapeutic_category' AND json_type = 'array'
    AND list_has_all(['VARCHAR', 'NULL'], json_type(member, '$[*]'))
)
UNION
SELECT page_id, pos, 'bad_date'
FROM record_members JOIN date_readings ON raw_text = (member ->> '$')
WHERE is_known AND member_name LIKE '%date' AND json_type = 'string' AND failed
