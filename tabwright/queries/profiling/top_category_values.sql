WITH texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['full_name', 'sex', 'ticket', 'cabin', 'embarked'])::VARCHAR
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE value IS NOT NULL
),
counted AS (
    SELECT column_name, value, count(*) AS n
    FROM texts
    GROUP BY ALL
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INT AS position,
    value, n, count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM counted
QUALIFY position <= 10
