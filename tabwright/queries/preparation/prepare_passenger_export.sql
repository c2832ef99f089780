WITH numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
medians AS (
    SELECT column_name, median(value) FILTER (isfinite(value)) AS fill
    FROM numbers
    GROUP BY column_name
),
scales AS (
    SELECT column_name, fill, avg(filled) AS mean,
        IF(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM (SELECT *, IF(isfinite(value), value, fill) AS filled FROM numbers JOIN medians USING (column_name))
    GROUP BY column_name, fill
),
raw_numbers AS (
    SELECT passenger_id, column_name, value
    FROM (
        SELECT passenger_id, COLUMNS(['pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
),
scaled AS (
    SELECT passenger_id, column_name, (IF(isfinite(value), value, fill) - mean) / scale AS value
    FROM raw_numbers LEFT JOIN scales USING (column_name)
),
texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['sex', 'embarked'])::VARCHAR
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
    SELECT column_name, first(value ORDER BY n DESC, value) AS fill, count(*) AS categories
    FROM counted
    GROUP BY column_name
),
vocabulary AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
    FROM counted
),
raw_texts AS (
    SELECT passenger_id, column_name, value
    FROM (
        SELECT passenger_id, COLUMNS(['sex', 'embarked'])::VARCHAR
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
),
filled AS (
    SELECT DISTINCT passenger_id, column_name, coalesce(value, fill) AS value
    FROM raw_texts LEFT JOIN modes USING (column_name)
),
numeric_features AS (
    SELECT passenger_id,
        max(value) FILTER (column_name = 'pclass') AS pclass,
        max(value) FILTER (column_name = 'age') AS age,
        max(value) FILTER (column_name = 'sibsp') AS sibsp,
        max(value) FILTER (column_name = 'parch') AS parch,
        max(value) FILTER (column_name = 'fare') AS fare
    FROM scaled
    GROUP BY passenger_id
),
hot_features AS (
    SELECT passenger_id,
        max('sex_' || value) FILTER (column_name = 'sex' AND code > 0) AS sex_feature,
        max('embarked_' || value) FILTER (column_name = 'embarked' AND code > 0) AS embarked_feature
    FROM filled LEFT JOIN vocabulary USING (column_name, value)
    GROUP BY passenger_id
)
SELECT *
FROM (SELECT passenger_id, survived FROM passengers)
JOIN numeric_features USING (passenger_id)
JOIN hot_features USING (passenger_id)
