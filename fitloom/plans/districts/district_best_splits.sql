WITH clean AS (
    SELECT district_id, ocean_proximity,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (district_id, ocean_proximity)))
            THEN COLUMNS(* EXCLUDE (district_id, ocean_proximity)) END
    FROM districts
), cells AS (
    SELECT feature, x, median_house_value AS y, ocean_proximity AS class
    FROM clean UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (district_id, ocean_proximity, median_house_value))))
), by_value AS (
    SELECT DISTINCT 'mse' AS criterion, feature, x, count(*) OVER below AS n_left, count(*) OVER above AS n_right,
        n_left * var_pop(y) OVER below + n_right * var_pop(y) OVER above AS impurity
    FROM cells
    WHERE y IS NOT NULL
    WINDOW below AS (PARTITION BY feature ORDER BY x),
        above AS (PARTITION BY feature ORDER BY x GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
), class_counts AS (
    SELECT feature, x, classes.class, count(*) FILTER (cells.class = classes.class) AS k
    FROM cells, (SELECT DISTINCT class FROM cells WHERE class IS NOT NULL) AS classes
    WHERE cells.class IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT feature, x, list(below) AS lefts, list(everywhere - below) AS rights,
        sum(below) AS n_left, sum(everywhere - below) AS n_right
    FROM (
        SELECT *, sum(k) OVER (PARTITION BY feature, class ORDER BY x) AS below,
            sum(k) OVER (PARTITION BY feature, class) AS everywhere
        FROM class_counts
    )
    GROUP BY feature, x
), levels AS (
    SELECT * FROM by_value
    UNION ALL
    SELECT 'gini', feature, x, n_left, n_right,
        n_left - list_sum([k * k / n_left FOR k IN lefts]) + n_right - list_sum([k * k / n_right FOR k IN rights])
    FROM sides
    UNION ALL
    SELECT 'entropy', feature, x, n_left, n_right,
        list_sum([k * ln(n_left / k) FOR k IN lefts IF k > 0]) + list_sum([k * ln(n_right / k) FOR k IN rights IF k > 0])
    FROM sides
), candidates AS (
    SELECT criterion, feature, (x + lead(x) OVER (PARTITION BY criterion, feature ORDER BY x)) / 2 AS threshold,
        impurity / (n_left + n_right) AS cost, n_left::BIGINT AS n_left, n_right::BIGINT AS n_right
    FROM levels
)
SELECT * FROM candidates
WHERE threshold IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY criterion, feature ORDER BY cost, threshold) = 1
