WITH numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])::DOUBLE
        FROM rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
medians AS (
    SELECT column_name, median(value) FILTER (isfinite(value)) AS fill
    FROM numbers
    GROUP BY column_name
),
arrived AS (
    SELECT rental_id, column_name, value
    FROM (
        SELECT rental_id, COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])::DOUBLE
        FROM new_rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rental_id))))
)
SELECT rental_id,
    max(IF(isfinite(value), value, fill)) FILTER (column_name = 'bedrooms') AS bedrooms,
    max(IF(isfinite(value), value, fill)) FILTER (column_name = 'bathrooms') AS bathrooms,
    max(IF(isfinite(value), value, fill)) FILTER (column_name = 'floor_area_sqm') AS floor_area_sqm,
    max(IF(isfinite(value), value, fill)) FILTER (column_name = 'living_rooms') AS living_rooms,
    max(IF(isfinite(value), value, fill)) FILTER (column_name = 'latitude') AS latitude,
    max(IF(isfinite(value), value, fill)) FILTER (column_name = 'longitude') AS longitude
FROM arrived LEFT JOIN medians USING (column_name)
GROUP BY rental_id
