WITH split AS (
    SELECT file_id, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
        END AS fields
    FROM passenger_csv
),
headers AS (
    SELECT file_id, line_text, fields AS names,
        list_transform(fields, lambda name: lower(trim(name, ' '))) AS keys
    FROM split
    WHERE line_no = 0
),
judged AS (
    SELECT s.file_id,
        list_filter(['survived', 'pclass', 'sex', 'age'], lambda name: NOT list_contains(keys,
            name)) AS absent,
        CASE WHEN h.file_id IS NULL THEN 'header is absent'
            WHEN keys IS NULL THEN 'header is badly quoted'
            WHEN len(list_distinct(keys)) < len(keys) THEN 'header repeats a name'
            WHEN len(absent) > 0 THEN 'header lacks ' || array_to_string(absent, ', ')
            WHEN s.line_text = '' THEN 'record is empty'
            WHEN s.fields IS NULL THEN 'record is badly quoted'
            WHEN len(s.fields) > len(keys) THEN 'record has more fields than its header'
        END AS reason
    FROM split s LEFT JOIN headers h ON s.file_id = h.file_id
    WHERE s.line_no <> 0
)
SELECT file_id, reason, count(*) AS records
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
