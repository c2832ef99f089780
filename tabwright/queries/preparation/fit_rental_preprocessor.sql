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
features AS (
    SELECT unnest(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude', 'longitude',
        'tenure', 'property_type', 'energy_rating', 'outcode']) AS column_name,
        unnest(range(10))::INT AS position
)
SELECT column_name AS feature, position, IF(position < 6, 'numeric', 'categorical') AS kind,
    scales.fill AS fill_number, mean, scale, modes.fill AS fill_text,
    IF(position < 6, NULL, coalesce(categories, 0)) AS categories
FROM features LEFT JOIN scales USING (column_name) LEFT JOIN modes USING (column_name)
