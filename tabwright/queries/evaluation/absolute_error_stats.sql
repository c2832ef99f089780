WITH scored AS (
    SELECT log.*, ln(1 + rent) AS actual, actual - predicted AS residual, abs(residual) AS abs_error
    FROM (SELECT DISTINCT * FROM rent_predictions) AS log
    JOIN rentals USING (rental_id)
    WHERE split_name = 'test' AND isfinite(predicted) AND isfinite(rent) AND rent > -1
)
SELECT model_name, count(*) AS n, avg(abs_error) AS mean, median(abs_error) AS median,
    stddev_samp(abs_error) AS deviation, max(abs_error) AS max_error, quantile_cont(abs_error, 0.95) AS p95
FROM scored
GROUP BY model_name
