WITH scaled AS (
    SELECT point_id, x1 AS a, x2 AS b,
        coalesce((a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0), 0) AS unit_a,
        coalesce((b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0), 0) AS unit_b
    FROM shape_points
    WHERE shape = 'moons' AND isfinite(x1) AND isfinite(x2)
)
SELECT least(floor(20 * unit_a), 19)::INT AS cell_1, least(floor(20 * unit_b), 19)::INT AS cell_2, count(*) AS n_points,
    min(point_id) AS point_id, arg_min(unit_a, point_id) AS scaled_1, arg_min(unit_b, point_id) AS scaled_2
FROM scaled
GROUP BY cell_1, cell_2
