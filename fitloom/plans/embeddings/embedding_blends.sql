WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), linked AS (
    SELECT vec_id, v, coalesce(lead(vec_id) OVER in_class, first(vec_id) OVER in_class) AS next_vec_id,
        coalesce(lead(v) OVER in_class, first(v) OVER in_class) AS next_v
    FROM vectors
    WHERE label IS NOT NULL
    WINDOW in_class AS (PARTITION BY label ORDER BY vec_id)
)
SELECT vec_id, step::INT AS step_no, next_vec_id, [v[i] + (next_v[i] - v[i]) * step / 3 FOR i IN range(1, 65)] AS blended
FROM linked, range(4) AS steps (step)
