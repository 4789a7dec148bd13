WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), cells AS (
    SELECT district_id, column_name, x
    FROM clean UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (district_id, ocean_proximity))))
)
SELECT column_name, count(x) AS n, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
    sum(x) AS total, avg(x) AS mean, stddev_samp(x) AS std_sample, var_pop(x) AS var_population, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM cells
GROUP BY column_name
