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
usable AS (
    SELECT file_id
    FROM headers
    WHERE len(list_distinct(keys)) = len(keys)
        AND list_has_all(keys, ['survived', 'pclass', 'sex', 'age'])
),
typed AS (
    SELECT *, IF(number = floor(number), TRY_CAST(trim(text) AS BIGINT), NULL) AS whole
    FROM cells JOIN usable USING (file_id)
)
SELECT file_id, line_no,
    max(whole) FILTER (key = 'passengerid') AS passenger_id,
    max(whole) FILTER (key = 'survived') AS survived,
    max(whole) FILTER (key = 'pclass') AS pclass,
    max(text) FILTER (key = 'name') AS full_name,
    max(text) FILTER (key = 'sex') AS sex,
    max(number) FILTER (key = 'age') AS age,
    max(whole) FILTER (key = 'sibsp') AS sibsp,
    max(whole) FILTER (key = 'parch') AS parch,
    max(text) FILTER (key = 'ticket') AS ticket,
    max(number) FILTER (key = 'fare') AS fare,
    max(text) FILTER (key = 'cabin') AS cabin,
    max(text) FILTER (key = 'embarked') AS embarked
FROM typed
GROUP BY file_id, line_no
