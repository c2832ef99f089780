WITH scored AS (
    SELECT log.*, survived AS actual
    FROM (SELECT DISTINCT * FROM survival_predictions) AS log
    JOIN passengers USING (passenger_id)
    WHERE predicted IN (0, 1) AND survived IN (0, 1)
),
cells AS (
    SELECT model_name, unnest([0, 0, 1, 1])::BIGINT AS actual, unnest([0, 1, 0, 1])::BIGINT AS predicted
    FROM (SELECT DISTINCT model_name FROM survival_predictions)
)
SELECT model_name, actual, predicted, count(prediction_id) AS n
FROM cells LEFT JOIN scored USING (model_name, actual, predicted)
GROUP BY ALL
