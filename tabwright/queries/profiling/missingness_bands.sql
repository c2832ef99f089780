WITH tidy AS (
    SELECT rental_id, tenure, property_type, energy_rating, outcode,
        IF(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
        IF(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
        IF(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
        IF(isnan(living_rooms), NULL, living_rooms) AS living_rooms,
        IF(isnan(latitude), NULL, latitude) AS latitude,
        IF(isnan(longitude), NULL, longitude) AS longitude,
        IF(isnan(rent), NULL, rent) AS rent,
        IF(isnan(rent_lower), NULL, rent_lower) AS rent_lower,
        IF(isnan(rent_upper), NULL, rent_upper) AS rent_upper,
        IF(isnan(sale_lower), NULL, sale_lower) AS sale_lower,
        IF(isnan(sale_price), NULL, sale_price) AS sale_price,
        IF(isnan(sale_upper), NULL, sale_upper) AS sale_upper,
        IF(isnan(sale_change), NULL, sale_change) AS sale_change,
        IF(isnan(sale_change_pct), NULL, sale_change_pct) AS sale_change_pct
    FROM rentals
),
flags AS (
    SELECT rental_id, (100 * (row_number() OVER (ORDER BY rental_id) - 1) // count(*) OVER ())::INT AS band,
        COLUMNS(* EXCLUDE rental_id) IS NULL
    FROM tidy
)
SELECT band, column_name, min(rental_id) AS first_id, max(rental_id) AS last_id, count(*) AS row_count,
    count(*) FILTER (is_missing) AS missing, missing / row_count AS missing_share
FROM flags UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE (rental_id, band))))
GROUP BY band, column_name
QUALIFY sum(missing) OVER (PARTITION BY column_name) > 0
