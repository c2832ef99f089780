WITH numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude', 'longitude',
            'rent', 'rent_lower', 'rent_upper', 'sale_lower', 'sale_price', 'sale_upper', 'sale_change',
            'sale_change_pct'])::DOUBLE
        FROM rentals
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
)
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS deviation,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, quantile_cont(value, 0.95) AS p95
FROM unnest(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude', 'longitude', 'rent',
    'rent_lower', 'rent_upper', 'sale_lower', 'sale_price', 'sale_upper', 'sale_change',
    'sale_change_pct']) AS wanted(column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name
