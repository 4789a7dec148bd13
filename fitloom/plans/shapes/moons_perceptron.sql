WITH RECURSIVE points AS (
    SELECT x1, x2, 2 * label - 1 AS t
    FROM shape_points
    WHERE shape = 'moons' AND isfinite(x1) AND isfinite(x2) AND label IS NOT NULL
), passes (pass_no, w1, w2, bias, n_mistakes) AS (
    SELECT 0, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::BIGINT
    UNION ALL
    SELECT pass_no + 1, w1 + avg(wrong * t * x1), w2 + avg(wrong * t * x2), bias + avg(wrong * t), sum(wrong)
    FROM (SELECT *, (t * (w1 * x1 + w2 * x2 + bias) <= 0)::INT AS wrong FROM passes, points WHERE pass_no < 20)
    GROUP BY pass_no, w1, w2, bias
)
SELECT * FROM passes WHERE pass_no > 0
