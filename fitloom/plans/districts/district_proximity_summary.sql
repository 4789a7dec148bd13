WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), ages AS (
    SELECT ocean_proximity, housing_median_age AS commonest_age, count(*) AS n_commonest_age
    FROM clean
    WHERE housing_median_age IS NOT NULL
    GROUP BY ocean_proximity, housing_median_age
    QUALIFY row_number() OVER (PARTITION BY ocean_proximity ORDER BY count(*) DESC, housing_median_age) = 1
), house_values AS (
    SELECT ocean_proximity, count(x) AS value_count, avg(x) AS value_mean, stddev_pop(x) AS value_std,
        max(x) AS value_max, quantile_cont(x, [0.25, 0.5, 0.75]) AS value_quartiles,
        nullif(count(*) FILTER (x = highest), 0) AS n_dearest
    FROM (SELECT *, median_house_value AS x, max(x) OVER (PARTITION BY ocean_proximity) AS highest FROM clean)
    WHERE ocean_proximity IS NOT NULL
    GROUP BY ocean_proximity
)
SELECT * EXCLUDE (n_dearest), n_dearest FROM house_values LEFT JOIN ages USING (ocean_proximity)
