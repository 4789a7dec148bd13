WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), cells AS (
    SELECT district_id, column_name, x
    FROM clean UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (district_id, ocean_proximity))))
), ranges AS (
    SELECT column_name, count(x) AS total,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells
    WHERE x IS NOT NULL
    GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((50 * (x - lo)) / (hi - lo)), 49)::INT AS bin_no, count(*) AS found
    FROM cells JOIN ranges USING (column_name)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge, lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge,
    coalesce(found, 0) AS n, n / ((hi - lo) / 50 * total) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (column_name, bin_no)
