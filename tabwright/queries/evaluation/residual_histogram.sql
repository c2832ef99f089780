WITH scored AS (
    SELECT log.*, ln(1 + rent) AS actual, actual - predicted AS residual, abs(residual) AS abs_error
    FROM (SELECT DISTINCT * FROM rent_predictions) AS log
    JOIN rentals USING (rental_id)
    WHERE split_name = 'test' AND isfinite(predicted) AND isfinite(rent) AND rent > -1
),
points AS (
    SELECT model_name, residual AS x FROM scored
),
ranges AS (
    SELECT model_name, min(x) - IF(min(x) = max(x), 0.5, 0) AS lo,
        max(x) + IF(min(x) = max(x), 0.5, 0) AS hi
    FROM points
    GROUP BY model_name
),
counts AS (
    SELECT model_name, least(floor((x - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM points JOIN ranges USING (model_name)
    GROUP BY ALL
)
SELECT model_name, bin, lo + bin * (hi - lo) / 50 AS lower_edge,
    lo + (bin + 1) * (hi - lo) / 50 AS upper_edge, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges)
LEFT JOIN counts USING (model_name, bin)
