SELECT passenger_id, survived, pclass,
    lower(regexp_replace(sex, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sex,
    IF(isfinite(age), age, NULL) AS age, coalesce(sibsp, 0) AS sibsp, coalesce(parch, 0) AS parch,
    IF(isfinite(fare), fare, NULL) AS fare, embarked
FROM passengers
WHERE survived IN (0, 1) AND pclass IS NOT NULL AND sex IS NOT NULL
