WITH points AS (
    SELECT unnest(['shared', 'own']) AS edges, survived, age AS x
    FROM passengers
    WHERE survived IN (0, 1) AND isfinite(age)
),
ranges AS (
    SELECT DISTINCT edges, survived,
        min(x) OVER scope - IF(min(x) OVER scope = max(x) OVER scope, 0.5, 0) AS lo,
        max(x) OVER scope + IF(min(x) OVER scope = max(x) OVER scope, 0.5, 0) AS hi
    FROM points
    WINDOW scope AS (PARTITION BY edges, IF(edges = 'own', survived, NULL))
),
counts AS (
    SELECT edges, survived, least(floor((x - lo) * 30 / (hi - lo)), 29)::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (edges, survived)
    GROUP BY ALL
),
bins AS (
    SELECT edges, survived, bin, lo + bin * (hi - lo) / 30 AS lower_edge,
        lo + (bin + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges)
    LEFT JOIN counts USING (edges, survived, bin)
)
SELECT *,
    IF(edges = 'shared', sum(n) OVER (PARTITION BY edges, bin ORDER BY survived) - n,
        NULL)::BIGINT AS stack_base
FROM bins
