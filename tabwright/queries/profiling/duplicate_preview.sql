WITH tidy AS (
    SELECT * REPLACE (IF(isnan(age), NULL, age) AS age, IF(isnan(fare), NULL, fare) AS fare)
    FROM passengers
),
members AS (
    SELECT *
    FROM tidy
    QUALIFY count(*) OVER (PARTITION BY survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare,
        cabin, embarked) > 1
)
SELECT row_number() OVER (ORDER BY survived, pclass, full_name, sex, age, sibsp, parch, ticket, fare, cabin,
    embarked, passenger_id)::INT AS position, *
FROM members
QUALIFY position <= 10
