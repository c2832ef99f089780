WITH numbers AS (
    SELECT rental_id, column_name, value
    FROM (
        SELECT rental_id, COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude', 'rent'])::DOUBLE
        FROM rentals WHERE rent IS NOT NULL AND NOT isnan(rent)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rental_id))))
    WHERE isfinite(value)
),
measures AS (
    SELECT ['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude', 'longitude',
        'rent'] AS names
),
cells AS (
    SELECT column_a, unnest(names) AS column_b
    FROM (SELECT unnest(names) AS column_a, names FROM measures)
),
points AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
    FROM numbers a JOIN numbers b USING (rental_id)
)
SELECT column_a, column_b, count(x) AS n, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM cells LEFT JOIN points USING (column_a, column_b)
GROUP BY column_a, column_b
