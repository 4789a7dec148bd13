WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), outputs AS (
    SELECT label, unit, v[unit + 1] AS z, 1 / (1 + exp(-z)) AS p, v[unit + 11] AS g
    FROM vectors, range(10) AS units (unit)
    WHERE label BETWEEN 0 AND 9
), units AS (
    SELECT label, count(*) AS n, avg(p) AS q,
        avg(if(unit = label, greatest(0, 0.9 - p) ^ 2, 0.5 * greatest(0, p - 0.1) ^ 2)) AS margin,
        avg(greatest(0, if(unit = label, 1 - z, 1 + z))) AS hinge,
        avg((exp(g) + z * z - 1 - g) / 2) AS latent
    FROM outputs
    GROUP BY label, unit
)
SELECT label, n, sum(margin) AS margin_loss, sum(hinge) AS hinge_loss, sum(latent) AS latent_loss,
    sum(0.1 * ln(0.1 / q) + 0.9 * ln(0.9 / (1 - q))) AS sparsity_loss
FROM units
GROUP BY label, n
