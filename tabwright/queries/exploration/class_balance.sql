WITH classes AS (
    SELECT count(*) FILTER (survived = 0) AS negatives, count(*) FILTER (survived = 1) AS positives,
        10 * abs(negatives - positives) > negatives + positives AS imbalanced
    FROM passengers
)
SELECT survived::BIGINT AS survived, IF(survived = 1, positives, negatives) AS n,
    n / greatest(negatives + positives, 1) AS share,
    negatives / nullif(positives, 0) AS negatives_per_positive, imbalanced
FROM (SELECT *, unnest([0, 1]) AS survived FROM classes)
