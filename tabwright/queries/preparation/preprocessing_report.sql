WITH tidy AS (
    SELECT * REPLACE (IF(isnan(age), NULL, age) AS age, IF(isnan(fare), NULL, fare) AS fare)
    FROM passengers
),
filled AS (
    SELECT survived,
        IF(isfinite(pclass), pclass, (SELECT median(pclass) FROM tidy WHERE isfinite(pclass))) AS pclass,
        IF(isfinite(age), age, (SELECT median(age) FROM tidy WHERE isfinite(age))) AS age,
        IF(isfinite(sibsp), sibsp, (SELECT median(sibsp) FROM tidy WHERE isfinite(sibsp))) AS sibsp,
        IF(isfinite(parch), parch, (SELECT median(parch) FROM tidy WHERE isfinite(parch))) AS parch,
        IF(isfinite(fare), fare, (SELECT median(fare) FROM tidy WHERE isfinite(fare))) AS fare,
        coalesce(sex, (SELECT sex FROM tidy GROUP BY sex ORDER BY count(sex) DESC, sex LIMIT 1)) AS sex,
        coalesce(embarked, (SELECT embarked FROM tidy GROUP BY embarked ORDER BY count(embarked) DESC,
            embarked LIMIT 1)) AS embarked
    FROM tidy
),
features AS (
    SELECT * EXCLUDE survived FROM filled
)
SELECT count(*) AS row_count, 12::BIGINT AS raw_columns,
    5 + greatest(count(DISTINCT sex) - 1, 0) + greatest(count(DISTINCT embarked) - 1, 0) AS feature_count,
    (SELECT count(*) FROM (SELECT COLUMNS(*) IS NULL FROM tidy) UNPIVOT (gap FOR name IN (COLUMNS(*)))
        WHERE gap) AS missing_before,
    (SELECT count(*) FROM (SELECT COLUMNS(*) IS NULL FROM features) UNPIVOT (gap FOR name IN (COLUMNS(*)))
        WHERE gap) AS missing_after,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE passenger_id FROM tidy)) AS duplicates_raw,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM features)) AS duplicates_features,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM filled)) AS duplicates_labelled,
    100 * count(*) FILTER (survived = 1) / greatest(count(*), 1) AS survival_pct
FROM tidy
