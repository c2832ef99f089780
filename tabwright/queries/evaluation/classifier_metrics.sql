WITH scored AS (
    SELECT log.*, survived AS actual
    FROM (SELECT DISTINCT * FROM survival_predictions) AS log
    JOIN passengers USING (passenger_id)
    WHERE predicted IN (0, 1) AND survived IN (0, 1)
),
counts AS (
    SELECT model_name, count(*) AS n,
        count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
        count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (actual = 1 AND predicted = 1) AS tp
    FROM scored
    GROUP BY ALL
)
SELECT *, (tp + tn) / n AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM counts
