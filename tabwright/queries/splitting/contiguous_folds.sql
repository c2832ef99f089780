SELECT rental_id, (ntile(5) OVER (ORDER BY rental_id) - 1)::INT AS fold
FROM rentals
WHERE rent IS NOT NULL AND NOT isnan(rent)
