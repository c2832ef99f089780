WITH numbers AS (
    SELECT rent, column_name, value
    FROM (
        SELECT rent, COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])::DOUBLE
        FROM rentals WHERE isfinite(rent) AND rent > -1
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rent))))
    WHERE isfinite(value)
),
points AS (
    SELECT column_name AS feature, value AS x, ln(1 + rent) AS y FROM numbers
),
across AS (
    SELECT feature, min(x) - IF(min(x) = max(x), 0.5, 0) AS x_lo,
        max(x) + IF(min(x) = max(x), 0.5, 0) AS x_hi
    FROM points
    GROUP BY feature
),
upward AS (
    SELECT feature, min(y) - IF(min(y) = max(y), 0.5, 0) AS y_lo,
        max(y) + IF(min(y) = max(y), 0.5, 0) AS y_hi
    FROM points
    GROUP BY feature
),
cells AS (
    SELECT feature,
        least(floor((x - x_lo) * 50 / (x_hi - x_lo)), 49)::INT AS x_bin,
        least(floor((y - y_lo) * 50 / (y_hi - y_lo)), 49)::INT AS y_bin,
        x_lo + x_bin * (x_hi - x_lo) / 50 AS x_lower, y_lo + y_bin * (y_hi - y_lo) / 50 AS y_lower
    FROM points JOIN across USING (feature) JOIN upward USING (feature)
)
SELECT *, count(*) AS n
FROM cells
GROUP BY ALL
