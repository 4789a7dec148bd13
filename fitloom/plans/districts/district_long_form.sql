WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), cells AS (
    SELECT district_id, column_name, x
    FROM clean UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (district_id, ocean_proximity))))
)
SELECT district_id, column_name AS attribute, x AS amount, x - avg(x) OVER (PARTITION BY column_name) AS centred
FROM cells
WHERE x IS NOT NULL
