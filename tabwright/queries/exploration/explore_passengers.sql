WITH classes AS (
    SELECT count(*) FILTER (survived = 0) AS negatives, count(*) FILTER (survived = 1) AS positives,
        10 * abs(negatives - positives) > negatives + positives AS imbalanced
    FROM passengers
),
usable AS (
    SELECT survived, pclass, lower(regexp_replace(sex, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sex
    FROM passengers
    WHERE survived IN (0, 1) AND pclass IS NOT NULL AND sex IS NOT NULL
),
cells AS (
    SELECT pclass, sex, pclass || '/' || sex AS item, avg(survived) AS rate
    FROM usable
    GROUP BY pclass, sex
),
counts AS (
    SELECT 'passengers' AS table_name, column_name, present, (SELECT count(*) FROM passengers) AS row_count
    FROM (
        SELECT count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
        FROM passengers
    ) UNPIVOT (present FOR column_name IN (COLUMNS(*)))
),
numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['age'])::DOUBLE
        FROM passengers WHERE survived IN (0, 1)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY column_name
    HAVING count(*) >= 4
),
outliers AS (
    SELECT value FROM numbers JOIN fences USING (column_name) WHERE value NOT BETWEEN lower_fence AND upper_fence
)
SELECT 'balance' AS section, unnest(['count_0', 'count_1', 'imbalanced']) AS item,
    unnest([negatives, positives, imbalanced::INT])::DOUBLE AS value
FROM classes
UNION ALL SELECT 'by_sex', sex, avg(survived) FROM usable GROUP BY sex
UNION ALL SELECT 'by_class', pclass::VARCHAR, avg(survived) FROM usable GROUP BY pclass
UNION ALL SELECT 'by_group', item, rate FROM cells
UNION ALL (SELECT 'highest', item, rate FROM cells ORDER BY rate DESC, pclass, sex LIMIT 1)
UNION ALL (SELECT 'lowest', item, rate FROM cells ORDER BY rate, pclass, sex LIMIT 1)
UNION ALL (
    SELECT 'missing_pct', column_name, 100 * (row_count - present) / row_count
    FROM counts
    WHERE present < row_count
    ORDER BY present, column_name
    LIMIT 5
)
UNION ALL SELECT 'age_outliers', unnest(['count', 'min', 'max']), unnest([count(*), min(value), max(value)])
FROM outliers
