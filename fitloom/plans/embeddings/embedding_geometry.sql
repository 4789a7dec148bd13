WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centres AS (
    SELECT label, list(mean ORDER BY place) AS c
    FROM (SELECT label, place, avg(v[place]) AS mean FROM vectors, range(1, 65) AS places (place) GROUP BY ALL)
    GROUP BY label
), pairs AS (
    SELECT vec_id, v, c, list_dot_product(v, c) AS dot, list_dot_product(v, v) AS vv, list_dot_product(c, c) AS cc
    FROM vectors JOIN centres USING (label)
)
SELECT vec_id, list_sum([abs(x) FOR x IN v]) AS l1_norm, sqrt(vv) AS l2_norm, dot,
    CASE WHEN vv > 0 AND cc > 0 THEN acos(greatest(-1, least(1, dot / (sqrt(vv) * sqrt(cc))))) END AS angle,
    CASE WHEN cc > 0 THEN [x * dot / cc FOR x IN c] END AS projection,
    (dot + 1) ^ 3 AS poly_kernel, exp(-0.3 * list_distance(v, c) ^ 2) AS rbf_kernel,
    tanh(0.001 * dot + 1) AS sigmoid_kernel
FROM pairs
