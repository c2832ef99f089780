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
    UNION ALL
    SELECT 'new_rentals' AS table_name, column_name, present, (SELECT count(*) FROM new_rentals) AS row_count
    FROM (
        SELECT count(IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
        FROM new_rentals
    ) UNPIVOT (present FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'passengers' AS table_name, column_name, column_type, row_number() OVER ()::INT AS position
    FROM (DESCRIBE passengers)
    UNION ALL
    SELECT 'rentals' AS table_name, column_name, column_type, row_number() OVER ()::INT AS position
    FROM (DESCRIBE rentals)
    UNION ALL
    SELECT 'new_rentals' AS table_name, column_name, column_type, row_number() OVER ()::INT AS position
    FROM (DESCRIBE new_rentals)
),
typed AS (
    SELECT *,
        CASE column_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'other'
        END AS family
    FROM declared
)
SELECT table_name, column_name, position, family,
    CASE WHEN position = 1 THEN 'identifier'
        WHEN column_name IN ('survived', 'rent') THEN 'target'
        WHEN table_name = 'rentals' AND position > 12 THEN 'leakage'
        WHEN family IN ('integer', 'float') THEN 'numeric'
        WHEN family IN ('string', 'boolean') THEN 'categorical'
        ELSE 'unused'
    END AS role,
    row_count, count(*) OVER (PARTITION BY table_name)::INT AS column_count, present,
    count(*) OVER (PARTITION BY table_name, family)::INT AS family_columns
FROM typed JOIN counts USING (table_name, column_name)
