WITH tokens AS (
    SELECT *, nullif(regexp_extract(full_name, ',\s*([^.]+)\.', 1), '') AS token,
        coalesce(regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'Unknown') AS written
    FROM passengers
),
titled AS (
    SELECT *,
        CASE WHEN written IN ('Mlle', 'Ms') THEN 'Miss'
            WHEN written = 'Mme' THEN 'Mrs'
            WHEN written IN ('Lady', 'Countess', 'Capt', 'Col', 'Don', 'Dr', 'Major', 'Rev', 'Sir',
                'Jonkheer', 'Dona') THEN 'Rare'
            ELSE written
        END AS title
    FROM tokens
)
SELECT passenger_id, survived, pclass, sex, IF(isnan(age), NULL, age) AS age, sibsp, parch,
    IF(isnan(fare), NULL, fare) AS fare, embarked, title, sibsp + parch + 1 AS family_size,
    coalesce(family_size = 1, false)::INT AS is_alone
FROM titled
