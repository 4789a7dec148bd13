WITH scaled AS (
    SELECT point_id, x1 AS a, x2 AS b,
        coalesce((a - min(a) OVER ()) / nullif(max(a) OVER () - min(a) OVER (), 0), 0) AS unit_a,
        coalesce((b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0), 0) AS unit_b
    FROM shape_points
    WHERE shape = 'moons' AND isfinite(x1) AND isfinite(x2)
)
SELECT point_id, [unit_a, unit_b] AS scaled,
    [1, a, b, a * a, a * b, b * b, a * a * a, a * a * b, a * b * b, b * b * b] AS polynomial,
    [exp(-0.3 * ((a + 2) ^ 2 + b ^ 2)), exp(-0.3 * ((a - 1) ^ 2 + b ^ 2))] AS similarities,
    [(a + b) / sqrt(2), (b - a) / sqrt(2)] AS rotated
FROM scaled
