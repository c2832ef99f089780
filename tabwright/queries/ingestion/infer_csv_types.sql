WITH split AS (
    SELECT file_id, line_no, line_text,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN
            list_transform(
                regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                lambda field: IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
        END AS fields
    FROM rental_csv
),
headers AS (
    SELECT file_id, line_text, fields AS names,
        list_transform(fields, lambda name: lower(trim(name, ' '))) AS keys
    FROM split
    WHERE line_no = 0
),
cells AS (
    SELECT s.file_id, s.line_no, position, h.keys[position] AS key,
        list_position(h.keys, key) = position AS is_first,
        IF(list_contains(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'], s.fields[position]),
            NULL, s.fields[position]) AS text,
        IF(regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS number
    FROM split s
    JOIN headers h USING (file_id), unnest(generate_series(1, len(h.names))) AS places(position)
    WHERE s.line_no <> 0 AND s.line_text <> '' AND h.line_text <> '' AND len(s.fields) <= len(h.names)
),
named AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
    FROM headers
    WHERE line_text <> ''
)
SELECT file_id, position::INT AS position, column_name,
    CASE WHEN count(line_no) > 0 AND count(line_no) = count(TRY_CAST(text AS BIGINT))
            FILTER (regexp_full_match(text, ' *[+-]?[0-9]+ *')) THEN 'integer'
        WHEN count(number) = count(text) THEN 'float'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS records, count(text) AS present
FROM named LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, position, column_name
