WITH scored AS (
    SELECT log.*, survived AS actual
    FROM (SELECT DISTINCT * FROM survival_predictions) AS log
    JOIN passengers USING (passenger_id)
    WHERE predicted IN (0, 1) AND survived IN (0, 1)
),
counts AS (
    SELECT model_name, fold, count(*) AS n,
        count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
        count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (actual = 1 AND predicted = 1) AS tp
    FROM scored
    GROUP BY ALL
),
scores AS (
    SELECT model_name, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1 FROM counts WHERE fold IS NOT NULL
)
SELECT model_name, count(*) AS folds, avg(f1) AS mean_f1, min(f1) AS min_f1, max(f1) AS max_f1,
    row_number() OVER (ORDER BY round(avg(f1), 12) DESC, model_name)::INT AS position
FROM scores
GROUP BY model_name
