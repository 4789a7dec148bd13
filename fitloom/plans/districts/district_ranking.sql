WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
)
SELECT district_id, row_number() OVER so_far - 1 AS row_position,
    coalesce(sum(population) OVER so_far, 0) AS running_population,
    avg(median_income) OVER so_far AS running_mean_income,
    (ntile(100) OVER so_far - 1)::INT AS chunk_no
FROM clean
WINDOW so_far AS (ORDER BY median_house_value DESC NULLS LAST, district_id)
