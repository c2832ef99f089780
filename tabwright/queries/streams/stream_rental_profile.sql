WITH numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])::DOUBLE
        FROM new_rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode'])::VARCHAR
        FROM new_rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT column_name, coalesce(isnan(value), true) AS is_missing, IF(isfinite(value), value, NULL) AS number
    FROM numbers
    UNION ALL
    SELECT column_name, value IS NULL, NULL FROM texts
)
SELECT column_name AS feature, count(*) AS row_count, count(*) FILTER (is_missing) AS missing,
    100 * missing / row_count AS missing_pct, avg(number) AS mean, stddev_samp(number) AS deviation,
    min(number) AS min_value, max(number) AS max_value
FROM cells
GROUP BY column_name
