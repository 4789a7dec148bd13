WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), cells AS (
    SELECT vec_id, unnest(range(64))::INT AS place, unnest(v) AS x FROM vectors
)
SELECT a.place AS i, b.place AS j, count(*) AS n, sum(a.x * b.x) AS gram, covar_samp(a.x, b.x) AS covariance
FROM cells AS a JOIN cells AS b USING (vec_id)
GROUP BY ALL
