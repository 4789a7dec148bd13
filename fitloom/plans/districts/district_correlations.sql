WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), extended AS (
    SELECT * EXCLUDE (ocean_proximity),
        total_rooms / nullif(households, 0) AS rooms_per_household,
        total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room,
        population / nullif(households, 0) AS population_per_household
    FROM clean
), cells AS (
    SELECT * FROM extended UNPIVOT INCLUDE NULLS (x FOR variable IN (COLUMNS(* EXCLUDE (district_id))))
), pairs AS (
    SELECT a.variable AS variable_a, b.variable AS variable_b, count(a.x + b.x) AS n,
        CASE WHEN regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0 THEN corr(a.x, b.x) END AS correlation
    FROM cells AS a JOIN cells AS b USING (district_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY variable_a ORDER BY correlation DESC NULLS LAST, variable_b)::INT AS rank_no
FROM pairs
