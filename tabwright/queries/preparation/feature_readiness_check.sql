WITH flags AS (
    SELECT rental_id, coalesce(isfinite(rent) AND rent > -1, false) AS labelled,
        NOT coalesce(isfinite(COLUMNS(['bedrooms', 'bathrooms', 'floor_area_sqm', 'living_rooms', 'latitude',
            'longitude'])), false),
        COLUMNS(['tenure', 'property_type', 'energy_rating', 'outcode']) IS NULL
    FROM rentals
),
cells AS (
    SELECT * FROM flags UNPIVOT (gap FOR feature IN (COLUMNS(* EXCLUDE (rental_id, labelled))))
),
staged AS (
    SELECT 'raw' AS stage, rental_id, labelled, gap FROM cells
    UNION ALL SELECT 'labelled', rental_id, labelled, gap FROM cells WHERE labelled
    UNION ALL SELECT 'filled', rental_id, labelled, bool_and(gap) OVER (PARTITION BY feature)
        FROM cells WHERE labelled
)
SELECT stage, count(DISTINCT rental_id) AS feature_rows,
    count(DISTINCT rental_id) FILTER (labelled) AS label_rows, count(*) FILTER (gap) AS gap_cells,
    count(DISTINCT rental_id) FILTER (gap) AS gap_rows, feature_rows = label_rows AND gap_cells = 0 AS passed
FROM unnest(['raw', 'labelled', 'filled']) AS stages(stage)
LEFT JOIN staged USING (stage)
GROUP BY stage
