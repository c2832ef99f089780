WITH counts AS (
    SELECT 'passengers' AS table_name, column_name, present, (SELECT count(*) FROM passengers) AS row_count
    FROM (
        SELECT count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
        FROM passengers
    ) UNPIVOT (present FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rentals' AS table_name, column_name, present, (SELECT count(*) FROM rentals) AS row_count
    FROM (
        SELECT count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
        FROM rentals
    ) UNPIVOT (present FOR column_name IN (COLUMNS(*)))
),
gaps AS (
    SELECT *, row_count - present AS missing, greatest(row_count, 1) AS whole
    FROM counts
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name ORDER BY missing DESC, column_name)::INT AS position,
    missing, 100 * missing / whole AS missing_pct,
    round_even(10000 * missing / whole, 0) / 100 AS rounded_pct,
    100 * sum(missing) OVER own_table / sum(whole) OVER own_table AS table_missing_pct
FROM gaps
WINDOW own_table AS (PARTITION BY table_name)
