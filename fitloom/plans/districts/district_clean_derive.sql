WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
)
SELECT district_id,
    CASE WHEN ceil(median_income / 1.5) < 5 THEN ceil(median_income / 1.5) ELSE 5 END AS income_cat,
    total_rooms / nullif(households, 0) AS rooms_per_household,
    total_bedrooms / nullif(households, 0) AS bedrooms_per_household,
    population / nullif(households, 0) AS population_per_household,
    total_bedrooms / nullif(total_rooms, 0) AS bedrooms_per_room,
    ocean_proximity IS NULL OR (
        longitude + latitude + housing_median_age + total_rooms + population + households + median_income
        + median_house_value
    ) IS NULL AS is_incomplete
FROM clean
WHERE total_bedrooms IS NOT NULL
