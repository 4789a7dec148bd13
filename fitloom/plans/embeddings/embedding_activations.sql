WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), measured AS (
    SELECT vec_id, v, list_dot_product(v, v) AS s, [exp(x - list_max(v)) FOR x IN v] AS powers FROM vectors
)
SELECT vec_id,
    unnest(['sigmoid', 'tanh', 'step', 'relu', 'leaky_relu', 'elu', 'selu', 'softmax', 'squash']) AS activation,
    unnest([
        [1 / (1 + exp(-x)) FOR x IN v],
        [tanh(x) FOR x IN v],
        [(x >= 0)::DOUBLE FOR x IN v],
        [greatest(x, 0) FOR x IN v],
        [greatest(x, 0.01 * x) FOR x IN v],
        [if(x < 0, exp(x) - 1, x) FOR x IN v],
        [1.0507009873554805 * if(x < 0, 1.6732632423543772 * (exp(x) - 1), x) FOR x IN v],
        [x / list_sum(powers) FOR x IN powers],
        [x * s / (1 + s) / sqrt(s + 1e-7) FOR x IN v]
    ]) AS activated
FROM measured
