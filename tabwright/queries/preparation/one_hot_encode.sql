WITH texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['pclass', 'sex', 'embarked'])::VARCHAR
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE value IS NOT NULL
),
counted AS (
    SELECT column_name, value, count(*) AS n
    FROM texts
    GROUP BY ALL
),
modes AS (
    SELECT column_name, first(value ORDER BY n DESC, IF(column_name = 'pclass', TRY_CAST(value AS BIGINT), 0),
        value) AS fill, count(*) AS categories
    FROM counted
    GROUP BY column_name
),
vocabulary AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY IF(column_name = 'pclass',
        TRY_CAST(value AS BIGINT), 0), value) - 1 AS code
    FROM counted
),
raw_texts AS (
    SELECT passenger_id, column_name, value
    FROM (
        SELECT passenger_id, COLUMNS(['pclass', 'sex', 'embarked'])::VARCHAR
        FROM new_passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
),
filled AS (
    SELECT DISTINCT passenger_id, column_name, coalesce(value, fill) AS value
    FROM raw_texts LEFT JOIN modes USING (column_name)
)
SELECT passenger_id, column_name,
    list_transform(range(coalesce(categories, 0)), lambda place: coalesce(place = code,
        false)::INT) AS indicators,
    indicators[2:] AS indicators_drop_first
FROM filled LEFT JOIN vocabulary USING (column_name, value)
LEFT JOIN modes USING (column_name)
