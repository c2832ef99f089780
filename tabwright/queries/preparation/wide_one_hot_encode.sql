WITH texts AS (
    SELECT column_name, value
    FROM (
        SELECT COLUMNS(['full_name', 'sex', 'ticket', 'cabin', 'embarked'])::VARCHAR
        FROM passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    WHERE value IS NOT NULL
),
counted AS (
    SELECT column_name, value, count(*) AS n
    FROM texts
    GROUP BY ALL
),
modes AS (
    SELECT column_name, first(value ORDER BY n DESC, value) AS fill, count(*) AS categories
    FROM counted
    GROUP BY column_name
),
raw_texts AS (
    SELECT passenger_id, column_name, value
    FROM (
        SELECT passenger_id, COLUMNS(['full_name', 'sex', 'ticket', 'cabin', 'embarked'])::VARCHAR
        FROM new_passengers
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (passenger_id))))
),
filled AS (
    SELECT DISTINCT passenger_id, column_name, coalesce(value, fill) AS value
    FROM raw_texts LEFT JOIN modes USING (column_name)
),
features AS (
    SELECT column_name, value, count(*) OVER () AS width,
        row_number() OVER (ORDER BY list_position(['full_name', 'sex', 'ticket', 'cabin', 'embarked'],
            column_name), value) - 1 AS feature_index
    FROM counted
)
SELECT passenger_id, feature_index, 'cat__' || column_name || '_' || value AS feature_name, width
FROM filled JOIN features USING (column_name, value)
