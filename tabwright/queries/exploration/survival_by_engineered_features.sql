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
),
sized AS (
    SELECT title, coalesce(sibsp, 0) + coalesce(parch, 0) + 1 AS family_size, survived
    FROM titled
    WHERE survived IN (0, 1)
)
SELECT DISTINCT title, family_size,
    count(*) OVER (PARTITION BY title, family_size) AS n,
    avg(survived) OVER (PARTITION BY title, family_size) AS rate,
    avg(survived) OVER (PARTITION BY title) AS title_rate,
    avg(survived) OVER (PARTITION BY family_size) AS family_rate
FROM sized
