WITH points AS (
    SELECT 'raw' AS scale, rent AS x FROM rentals WHERE isfinite(rent)
    UNION ALL
    SELECT 'log', ln(1 + rent) FROM rentals WHERE isfinite(rent) AND rent > -1
),
boxes AS (
    SELECT scale, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM points
    GROUP BY scale
),
whiskers AS (
    SELECT scale, q1, median, q3,
        least(min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
        greatest(max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker
    FROM points JOIN boxes USING (scale)
    GROUP BY scale, q1, median, q3
)
SELECT scale, count(*) AS n, lower_whisker, q1, median, q3, upper_whisker,
    count(*) FILTER (x < lower_whisker) AS points_below, count(*) FILTER (x > upper_whisker) AS points_above
FROM points JOIN whiskers USING (scale)
GROUP BY ALL
