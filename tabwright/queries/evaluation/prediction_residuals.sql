WITH paired AS (
    SELECT prediction_id, log.rental_id, model_name, rentals.rental_id IS NOT NULL AS is_known,
        ln(1 + IF(isfinite(rent) AND rent > -1, rent, NULL)) AS actual,
        IF(isfinite(predicted), predicted, NULL) AS predicted
    FROM (SELECT DISTINCT * FROM rent_predictions) AS log
    LEFT JOIN rentals ON log.rental_id = rentals.rental_id
)
SELECT prediction_id, rental_id, model_name,
    CASE WHEN NOT is_known THEN 'no_rental'
        WHEN actual IS NULL THEN 'no_label'
        WHEN predicted IS NULL THEN 'no_prediction'
        ELSE 'ok'
    END AS status,
    actual, predicted, actual - predicted AS residual, abs(residual) AS abs_error
FROM paired
