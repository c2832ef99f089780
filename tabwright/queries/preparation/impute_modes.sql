WITH texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode'])::VARCHAR
        FROM rentals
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
raw_texts AS (
    SELECT rental_id, column_name, value
    FROM (
        SELECT rental_id, COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode'])::VARCHAR
        FROM new_rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rental_id))))
),
filled AS (
    SELECT DISTINCT rental_id, column_name, coalesce(value, fill) AS value
    FROM raw_texts LEFT JOIN modes USING (column_name)
)
SELECT rental_id,
    max(value) FILTER (column_name = 'tenure') AS tenure,
    max(value) FILTER (column_name = 'property_type') AS property_type,
    max(value) FILTER (column_name = 'energy_rating') AS energy_rating,
    max(value) FILTER (column_name = 'outcode') AS outcode
FROM filled
GROUP BY rental_id
