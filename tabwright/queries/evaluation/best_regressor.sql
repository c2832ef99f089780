WITH scored AS (
    SELECT log.*, ln(1 + rent) AS actual, actual - predicted AS residual, abs(residual) AS abs_error
    FROM (SELECT DISTINCT * FROM rent_predictions) AS log
    JOIN rentals USING (rental_id)
    WHERE split_name = 'validation' AND isfinite(predicted) AND isfinite(rent) AND rent > -1
),
metrics AS (
    SELECT model_name, split_name, count(*) AS n, sqrt(avg(residual ** 2)) AS rmse, avg(abs_error) AS mae,
        IF(min(actual) < max(actual), 1 - avg(residual ** 2) / var_pop(actual), NULL) AS r2
    FROM scored
    GROUP BY model_name, split_name
)
SELECT model_name, n, rmse, r2
FROM metrics
WHERE r2 IS NOT NULL
ORDER BY r2 DESC, model_name
LIMIT 1
