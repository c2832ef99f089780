WITH lineitem_text AS (
    SELECT IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)::VARCHAR)
    FROM lineitem
),
events_text AS (
    SELECT IF(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)::VARCHAR)
    FROM events
),
cells AS (
    SELECT 'lineitem' AS table_name, column_name, value, (SELECT count(*) FROM lineitem) AS row_count,
        (SELECT count(*) FROM lineitem)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM lineitem_text)) AS duplicate_rows
    FROM lineitem_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events' AS table_name, column_name, value, (SELECT count(*) FROM events) AS row_count,
        (SELECT count(*) FROM events)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM events_text)) AS duplicate_rows
    FROM events_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'lineitem' AS table_name, column_name, column_type, row_number() OVER ()::INT AS position
    FROM (DESCRIBE lineitem)
    UNION ALL
    SELECT 'events' AS table_name, column_name, column_type, row_number() OVER ()::INT AS position
    FROM (DESCRIBE events)
),
roles AS (
    SELECT table_name, column_name,
        CASE WHEN column_type IN ('BIGINT', 'INTEGER', 'DOUBLE') THEN 'numeric'
            WHEN column_type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical'
            ELSE 'unused'
        END AS role
    FROM declared
),
typed AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS copies,
        IF(role = 'numeric', TRY_CAST(value AS DOUBLE), NULL) AS number
    FROM roles LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, role, coalesce(max(row_count), 0) AS row_count,
    coalesce(max(duplicate_rows), 0) AS duplicate_rows, count(row_count) - count(value) AS missing,
    count(DISTINCT value) AS distinct_values, avg(number) FILTER (isfinite(number)) AS mean,
    median(number) FILTER (isfinite(number)) AS median,
    first(value ORDER BY copies DESC, value) FILTER (role = 'categorical') AS top_value
FROM typed
GROUP BY table_name, column_name, role
