WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), split AS (
    SELECT *, ('0x' || right(md5(unhex(
        array_to_string(list_reverse(regexp_extract_all(lpad(hex(district_id), 16, '0'), '..')), '')
    )), 2))::INT < 52 AS is_test
    FROM clean
), filled AS (
    SELECT district_id, is_test,
        coalesce(longitude, median(longitude) FILTER (NOT is_test) OVER (), 0) AS longitude,
        coalesce(latitude, median(latitude) FILTER (NOT is_test) OVER (), 0) AS latitude,
        coalesce(housing_median_age, median(housing_median_age) FILTER (NOT is_test) OVER (), 0) AS housing_median_age,
        coalesce(total_rooms, median(total_rooms) FILTER (NOT is_test) OVER (), 0) AS total_rooms,
        coalesce(total_bedrooms, median(total_bedrooms) FILTER (NOT is_test) OVER (), 0) AS total_bedrooms,
        coalesce(population, median(population) FILTER (NOT is_test) OVER (), 0) AS population,
        coalesce(households, median(households) FILTER (NOT is_test) OVER (), 0) AS households,
        coalesce(median_income, median(median_income) FILTER (NOT is_test) OVER (), 0) AS median_income
    FROM split
), cells AS (
    SELECT district_id, is_test, unnest(range(11)) AS slot,
        unnest([
            longitude, latitude, housing_median_age, total_rooms, total_bedrooms, population, households, median_income,
            coalesce(total_rooms / nullif(households, 0), 0),
            coalesce(population / nullif(households, 0), 0),
            coalesce(total_bedrooms / nullif(total_rooms, 0), 0)
        ]) AS x
    FROM filled
), moments AS (
    SELECT slot, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS spread FROM cells WHERE NOT is_test GROUP BY slot
), scaled AS (
    SELECT district_id, list((x - mean) / spread ORDER BY slot) AS numbers FROM cells JOIN moments USING (slot) GROUP BY ALL
), known AS (
    SELECT list(DISTINCT ocean_proximity ORDER BY ocean_proximity) AS categories
    FROM split
    WHERE NOT is_test AND ocean_proximity IS NOT NULL
)
SELECT district_id, is_test, numbers || [if(name = ocean_proximity, 1, 0)::DOUBLE FOR name IN categories] AS features
FROM split JOIN scaled USING (district_id), known
