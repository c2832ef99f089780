WITH tidy AS (
    SELECT tenure, property_type, energy_rating, outcode,
        IF(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
        IF(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
        IF(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
        IF(isnan(living_rooms), NULL, living_rooms) AS living_rooms,
        IF(isnan(latitude), NULL, latitude) AS latitude,
        IF(isnan(longitude), NULL, longitude) AS longitude,
        IF(isnan(rent), NULL, rent) AS rent
    FROM rentals
    WHERE rent IS NOT NULL AND NOT isnan(rent)
),
numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude', 'longitude',
            'rent'])::DOUBLE
        FROM tidy
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY column_name
),
gaps AS (
    SELECT column_name, missing
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM tidy) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
),
figures AS (
    SELECT 'rows' AS metric, 'all' AS column_name, count(*)::DOUBLE AS value, NULL AS per_row FROM tidy
    UNION ALL SELECT 'missing_cells', 'all', sum(missing), 11 FROM gaps
    UNION ALL SELECT 'duplicates', 'all', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tidy)), 1
        FROM tidy
    UNION ALL SELECT 'missing', column_name, missing, 1 FROM gaps
    UNION ALL SELECT 'outliers', column_name, count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence),
        1
        FROM unnest(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude', 'longitude',
            'rent']) AS wanted(column_name)
        LEFT JOIN numbers USING (column_name)
        LEFT JOIN fences USING (column_name)
        GROUP BY column_name
    UNION ALL SELECT 'above_20000', 'rent', count(*) FILTER (rent > 20000), 1 FROM tidy
    UNION ALL SELECT 'min', 'rent', min(rent), NULL FROM tidy
    UNION ALL SELECT 'max', 'rent', max(rent), NULL FROM tidy
)
SELECT metric, column_name, value,
    100 * value / (per_row * (SELECT greatest(count(*), 1) FROM tidy)) AS percent
FROM figures
