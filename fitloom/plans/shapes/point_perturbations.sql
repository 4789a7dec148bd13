SELECT point_id, dimension_no::INT AS dimension_no, step_no::INT AS step_no, (step_no - 5) / 10 AS delta,
    [x1 + if(dimension_no = 0, delta, 0), x2 + if(dimension_no = 1, delta, 0), x3 + if(dimension_no = 2, delta, 0)]
        AS perturbed
FROM shape_points, range(3) AS dimensions (dimension_no), range(11) AS steps (step_no)
WHERE shape = 'roll' AND isfinite(x1) AND isfinite(x2) AND isfinite(x3)
