WITH numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])::DOUBLE
        FROM rentals WHERE isfinite(rent) AND rent > -1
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
    SELECT rental_id, column_name, value
    FROM (
        SELECT rental_id, COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])::DOUBLE
        FROM new_rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rental_id))))
),
scaled AS (
    SELECT rental_id, column_name, (IF(isfinite(value), value, fill) - mean) / scale AS value
    FROM raw_numbers LEFT JOIN scales USING (column_name)
),
texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode'])::VARCHAR
        FROM rentals WHERE isfinite(rent) AND rent > -1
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
    SELECT rental_id, column_name, value
    FROM (
        SELECT rental_id, COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode'])::VARCHAR
        FROM new_rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rental_id))))
),
filled AS (
    SELECT DISTINCT rental_id, column_name, coalesce(value, fill) AS value
    FROM raw_texts LEFT JOIN modes USING (column_name)
),
numeric_features AS (
    SELECT rental_id,
        max(value) FILTER (column_name = 'bedrooms') AS bedrooms,
        max(value) FILTER (column_name = 'bathrooms') AS bathrooms,
        max(value) FILTER (column_name = 'floor_area_sqm') AS floor_area_sqm,
        max(value) FILTER (column_name = 'living_rooms') AS living_rooms,
        max(value) FILTER (column_name = 'latitude') AS latitude,
        max(value) FILTER (column_name = 'longitude') AS longitude
    FROM scaled
    GROUP BY rental_id
),
coded_features AS (
    SELECT rental_id,
        max(coalesce(code, -1)) FILTER (column_name = 'tenure') AS tenure,
        max(coalesce(code, -1)) FILTER (column_name = 'property_type') AS property_type,
        max(coalesce(code, -1)) FILTER (column_name = 'energy_rating') AS energy_rating,
        max(coalesce(code, -1)) FILTER (column_name = 'outcode') AS outcode
    FROM filled LEFT JOIN vocabulary USING (column_name, value)
    GROUP BY rental_id
)
SELECT *
FROM (SELECT rental_id, listed_at FROM new_rentals)
JOIN numeric_features USING (rental_id)
JOIN coded_features USING (rental_id)
