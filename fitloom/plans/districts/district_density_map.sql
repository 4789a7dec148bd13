WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
)
SELECT floor(4 * longitude)::INT AS cell_x, floor(4 * latitude)::INT AS cell_y, count(*) AS n_districts,
    coalesce(sum(population), 0) AS population, avg(median_house_value) AS mean_value,
    first(district_id ORDER BY median_house_value DESC, district_id)
        FILTER (median_house_value IS NOT NULL) AS dearest_district_id
FROM clean
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
GROUP BY cell_x, cell_y
