WITH scored AS (
    SELECT log.*, ln(1 + rent) AS actual, actual - predicted AS residual, abs(residual) AS abs_error
    FROM (SELECT DISTINCT * FROM rent_predictions) AS log
    JOIN rentals USING (rental_id)
    WHERE split_name = 'test' AND isfinite(predicted) AND isfinite(rent) AND rent > -1
)
SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY abs_error DESC, prediction_id)::INT AS position,
    prediction_id, rental_id, actual, predicted, residual, abs_error
FROM scored
QUALIFY position <= 20
