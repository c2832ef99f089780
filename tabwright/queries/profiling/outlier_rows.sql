WITH numbers AS (
    SELECT rental_id, column_name, value
    FROM (
        SELECT rental_id, COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude', 'rent'])::DOUBLE
        FROM rentals WHERE rent IS NOT NULL AND NOT isnan(rent)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rental_id))))
    WHERE isfinite(value)
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY column_name
)
SELECT rental_id, column_name, value, lower_fence, upper_fence
FROM numbers JOIN fences USING (column_name)
WHERE value NOT BETWEEN lower_fence AND upper_fence
