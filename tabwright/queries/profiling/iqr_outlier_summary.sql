WITH numbers AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['age', 'fare'])::DOUBLE
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
),
fences AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM numbers
    GROUP BY column_name
    HAVING count(*) >= 4
)
SELECT column_name, count(value) AS n, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS outliers,
    min(value) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS min_outlier,
    max(value) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS max_outlier,
    100 * outliers / (SELECT greatest(count(*), 1) FROM passengers) AS pct_of_rows,
    100 * outliers / greatest(n, 1) AS pct_of_values
FROM unnest(['age', 'fare']) AS wanted(column_name)
LEFT JOIN numbers USING (column_name)
LEFT JOIN fences USING (column_name)
GROUP BY column_name, q1, q3, lower_fence, upper_fence
