WITH tidy AS (
    SELECT rental_id, outcode, IF(isnan(rent), NULL, rent) AS rent FROM rentals
)
SELECT *, row_number() OVER (ORDER BY rent DESC NULLS LAST, rental_id) AS position,
    row_number() OVER (PARTITION BY outcode ORDER BY rent DESC NULLS LAST, rental_id) AS outcode_position
FROM tidy
