WITH scored AS (
    SELECT log.*, ln(1 + rent) AS actual, actual - predicted AS residual, abs(residual) AS abs_error
    FROM (SELECT DISTINCT * FROM rent_predictions) AS log
    JOIN rentals USING (rental_id)
    WHERE split_name = 'test' AND isfinite(predicted) AND isfinite(rent) AND rent > -1
),
ranges AS (
    SELECT model_name, min(actual) - IF(min(actual) = max(actual), 0.5, 0) AS lo,
        max(actual) + IF(min(actual) = max(actual), 0.5, 0) AS hi
    FROM scored
    GROUP BY model_name
),
levels AS (
    SELECT model_name, median(abs_error) AS median_error, quantile_cont(abs_error, 0.95) AS p95_error
    FROM scored
    GROUP BY model_name
)
SELECT model_name, least(floor((actual - lo) * 50 / (hi - lo)), 49)::INT AS bin, count(*) AS n,
    avg(actual) AS mean_actual, avg(predicted) AS mean_predicted, avg(residual) AS mean_residual,
    avg(abs_error) AS mean_abs_error, median_error, p95_error
FROM scored JOIN ranges USING (model_name) JOIN levels USING (model_name)
GROUP BY ALL
