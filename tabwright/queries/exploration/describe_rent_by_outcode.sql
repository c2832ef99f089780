SELECT outcode, count(rent) AS n, avg(rent) AS mean, stddev_samp(rent) AS deviation,
    min(rent) AS min_value, quantile_cont(rent, 0.25) AS q1, median(rent) AS median,
    quantile_cont(rent, 0.75) AS q3, max(rent) AS max_value
FROM rentals
WHERE outcode IS NOT NULL AND isfinite(rent)
GROUP BY outcode
