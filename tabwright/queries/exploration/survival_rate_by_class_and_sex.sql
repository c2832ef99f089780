WITH usable AS (
    SELECT survived, pclass, lower(regexp_replace(sex, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sex
    FROM passengers
    WHERE survived IN (0, 1) AND pclass IS NOT NULL AND sex IS NOT NULL
)
SELECT ['class_and_sex', 'class', 'sex'][grouping(pclass, sex) + 1] AS level, pclass, sex,
    count(*) AS n, sum(survived)::BIGINT AS survivors, avg(survived) AS rate
FROM usable
GROUP BY GROUPING SETS ((pclass, sex), (pclass), (sex))
