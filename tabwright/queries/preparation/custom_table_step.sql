WITH sizes AS (
    SELECT (sibsp + parch + 1)::DOUBLE AS size FROM passengers
),
filled AS (
    SELECT median(size) OVER () AS fill, coalesce(size, fill) AS size_filled FROM sizes
),
learned AS (
    SELECT max(fill) AS fill, avg(size_filled) AS mean,
        IF(min(size_filled) = max(size_filled), 1, stddev_pop(size_filled)) AS scale
    FROM filled
)
SELECT DISTINCT passenger_id, sibsp + parch + 1 AS family_size,
    (coalesce(family_size, (SELECT fill FROM learned)) - (SELECT mean FROM learned))
        / (SELECT scale FROM learned) AS family_size_scaled
FROM new_passengers
