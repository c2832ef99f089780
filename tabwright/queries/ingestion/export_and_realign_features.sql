SELECT rental_id,
    IF(isnan(bedrooms), NULL, bedrooms) AS bedrooms,
    IF(isnan(bathrooms), NULL, bathrooms) AS bathrooms,
    IF(isnan(floor_area_sqm), NULL, floor_area_sqm) AS floor_area_sqm,
    IF(isnan(living_rooms), NULL, living_rooms) AS living_rooms,
    IF(isnan(latitude), NULL, latitude) AS latitude,
    IF(isnan(longitude), NULL, longitude) AS longitude,
    tenure, property_type, energy_rating, outcode, ln(1 + rent) AS log_rent
FROM rentals
WHERE isfinite(rent) AND rent > -1
