WITH usable AS (
    SELECT survived, pclass, regexp_replace(sex, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS sex
    FROM passengers
    WHERE survived IN (0, 1)
)
SELECT pclass, avg(survived) FILTER (sex = 'female') AS female, avg(survived) FILTER (sex = 'male') AS male
FROM range(1, 4) AS classes(pclass)
LEFT JOIN usable USING (pclass)
GROUP BY pclass
