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
wanted AS (
    SELECT file_id, unnest(['Survived', 'Pclass', 'Sex', 'Age']) AS required_name
    FROM (SELECT DISTINCT file_id FROM passenger_csv)
),
matched AS (
    SELECT file_id, required_name, names,
        coalesce(len(list_filter(keys, lambda key: key = lower(required_name))), 0)::INT AS matches,
        list_position(keys, lower(required_name)) AS position
    FROM wanted LEFT JOIN headers USING (file_id)
)
SELECT file_id, required_name, matches, names[position] AS matched_name, position,
    bool_and(matches = 1) OVER (PARTITION BY file_id) AS file_ok
FROM matched
