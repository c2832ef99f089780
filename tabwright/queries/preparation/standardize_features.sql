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
        FROM new_passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
),
scaled AS (
    SELECT passenger_id, column_name, (IF(isfinite(value), value, fill) - mean) / scale AS value
    FROM raw_numbers LEFT JOIN scales USING (column_name)
)
SELECT passenger_id,
    max(value) FILTER (column_name = 'pclass') AS pclass,
    max(value) FILTER (column_name = 'age') AS age,
    max(value) FILTER (column_name = 'sibsp') AS sibsp,
    max(value) FILTER (column_name = 'parch') AS parch,
    max(value) FILTER (column_name = 'fare') AS fare
FROM scaled
GROUP BY passenger_id
