WITH points AS (
    SELECT 'raw' AS scale, rent AS x FROM rentals WHERE isfinite(rent)
    UNION ALL
    SELECT 'log', ln(1 + rent) FROM rentals WHERE isfinite(rent) AND rent > -1
),
ranges AS (
    SELECT scale, min(x) - IF(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM points
    GROUP BY scale
),
counts AS (
    SELECT scale, least(floor((x - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (scale)
    GROUP BY ALL
)
SELECT scale, bin, lo + bin * (hi - lo) / 50 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
LEFT JOIN counts USING (scale, bin)
