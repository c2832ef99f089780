WITH tidy AS (
    SELECT rental_id, tenure, property_type, energy_rating, outcode,
        IF(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
        IF(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
        IF(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
        IF(isnan(living_rooms), NULL, living_rooms) AS living_rooms,
        IF(isnan(latitude), NULL, latitude) AS latitude,
        IF(isnan(longitude), NULL, longitude) AS longitude,
        IF(isnan(rent), NULL, rent) AS rent
    FROM rentals
    WHERE rent IS NOT NULL AND NOT isnan(rent)
)
SELECT rental_id, min(rental_id) OVER equal AS first_id, count(*) OVER equal AS copies,
    rental_id <> min(rental_id) OVER equal AS is_repeat
FROM tidy
WINDOW equal AS (PARTITION BY bedrooms, bathrooms, floor_area_sqm, living_rooms, latitude, longitude, tenure,
    property_type, energy_rating, outcode, rent)
QUALIFY copies > 1
