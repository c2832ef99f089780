WITH tidy AS (
    SELECT * REPLACE (IF(isnan(age), NULL, age) AS age, IF(isnan(fare), NULL, fare) AS fare)
    FROM passengers
)
SELECT passenger_id, (COLUMNS(* EXCLUDE passenger_id) IS NULL)::INT
FROM tidy
