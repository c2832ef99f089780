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
usable AS (
    SELECT file_id
    FROM headers
    WHERE len(list_distinct(keys)) = len(keys)
        AND list_has_all(keys, ['bedrooms', 'bathrooms', 'floorareasqm', 'livingrooms', 'latitude',
            'longitude', 'tenure', 'propertytype', 'currentenergyrating', 'outcode',
            'rentestimate_currentprice'])
)
SELECT file_id, line_no,
    max(number) FILTER (key = 'bedrooms') AS bedrooms,
    max(number) FILTER (key = 'bathrooms') AS bathrooms,
    max(number) FILTER (key = 'floorareasqm') AS floor_area_sqm,
    max(number) FILTER (key = 'livingrooms') AS living_rooms,
    max(number) FILTER (key = 'latitude') AS latitude,
    max(number) FILTER (key = 'longitude') AS longitude,
    max(text) FILTER (key = 'tenure') AS tenure,
    max(text) FILTER (key = 'propertytype') AS property_type,
    max(text) FILTER (key = 'currentenergyrating') AS energy_rating,
    max(text) FILTER (key = 'outcode') AS outcode,
    max(number) FILTER (key = 'rentestimate_currentprice') AS rent
FROM cells JOIN usable USING (file_id)
GROUP BY file_id, line_no
HAVING rent IS NOT NULL
