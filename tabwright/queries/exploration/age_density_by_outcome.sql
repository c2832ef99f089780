WITH points AS (
    SELECT survived, age AS x FROM passengers WHERE survived IN (0, 1) AND isfinite(age)
),
ranges AS (
    SELECT unnest([0, 1])::BIGINT AS survived, coalesce(min(x) - (min(x) = max(x))::INT, 0) AS lo,
        coalesce(max(x) + (min(x) = max(x))::INT, 1) AS hi
    FROM points
),
counts AS (
    SELECT survived, least(floor((x - lo) * 30 / (hi - lo)), 29)::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (survived)
    GROUP BY ALL
)
SELECT survived, bin, lo + bin * width AS lower_edge, width,
    coalesce(n, 0) / (width * sum(n) OVER (PARTITION BY survived)) AS density
FROM (SELECT *, (hi - lo) / 30 AS width, unnest(range(30))::INT AS bin FROM ranges)
LEFT JOIN counts USING (survived, bin)
