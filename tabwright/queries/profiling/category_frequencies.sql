WITH texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode'])::VARCHAR
        FROM rentals WHERE rent IS NOT NULL AND NOT isnan(rent)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE value IS NOT NULL
),
counted AS (
    SELECT column_name, value, count(*) AS n
    FROM texts
    GROUP BY ALL
)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS position
FROM counted
