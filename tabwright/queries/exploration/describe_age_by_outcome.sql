SELECT survived, count(age) AS n, avg(age) AS mean, stddev_samp(age) AS deviation,
    min(age) AS min_value, quantile_cont(age, 0.25) AS q1, median(age) AS median,
    quantile_cont(age, 0.75) AS q3, max(age) AS max_value
FROM passengers
WHERE survived IN (0, 1) AND isfinite(age)
GROUP BY survived
