WITH numbers AS (
    SELECT passenger_id, column_name, value
    FROM (
        SELECT passenger_id, COLUMNS(['survived', 'pclass', 'age', 'sibsp', 'parch', 'fare'])::DOUBLE
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
    WHERE NOT isnan(value)
),
texts AS (
    SELECT passenger_id, column_name, value
    FROM (
        SELECT passenger_id, COLUMNS(['sex', 'embarked'])::VARCHAR
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
    WHERE value IS NOT NULL
),
firsts AS (
    SELECT column_name, value AS number_value, min(passenger_id) AS first_id FROM numbers GROUP BY ALL
    UNION ALL BY NAME
    SELECT column_name, value AS text_value, min(passenger_id) AS first_id FROM texts GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY first_id) AS position,
    number_value, text_value, first_id, count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM firsts
QUALIFY position <= 5 OR text_value IS NOT NULL
