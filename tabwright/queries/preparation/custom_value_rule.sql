WITH tokens AS (
    SELECT *, nullif(regexp_extract(full_name, ',\s*([^.]+)\.', 1), '') AS token,
        coalesce(regexp_replace(token, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'Unknown') AS written
    FROM passengers
)
SELECT passenger_id, written AS title
FROM tokens
