WITH tokens AS (
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
)
SELECT
    passenger_id,
    survived,
    pclass,
    IF(full_name IN (FROM tokens), NULL, full_name) AS full_name,
    IF(sex IN (FROM tokens), NULL, sex) AS sex,
    IF(isnan(age), NULL, age) AS age,
    sibsp,
    parch,
    IF(ticket IN (FROM tokens), NULL, ticket) AS ticket,
    IF(isnan(fare), NULL, fare) AS fare,
    IF(cabin IN (FROM tokens), NULL, cabin) AS cabin,
    IF(embarked IN (FROM tokens), NULL, embarked) AS embarked
FROM passengers
