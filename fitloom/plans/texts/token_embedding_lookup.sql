WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), numbered AS (
    SELECT row_number() OVER (ORDER BY vec_id) - 1 AS id, v FROM vectors
), tokens AS (
    SELECT doc_id, unnest(range(len(found)))::INT AS place, unnest(found) AS token
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS found FROM documents)
), vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token)::INT AS rank_no
    FROM tokens
    GROUP BY token
    QUALIFY rank_no < (SELECT count(*) FROM vectors)
), encoded AS (
    SELECT doc_id, place, token, coalesce(rank_no, 0) AS id FROM tokens LEFT JOIN vocabulary USING (token)
), means AS (
    SELECT doc_id, list(mean ORDER BY axis) AS mean_vector
    FROM (
        SELECT doc_id, axis, sum(n * x) / sum(n) AS mean
        FROM (SELECT doc_id, id, count(*) AS n FROM encoded GROUP BY ALL)
        JOIN (SELECT id, unnest(range(64)) AS axis, unnest(v) AS x FROM numbered) USING (id)
        GROUP BY ALL
    )
    GROUP BY doc_id
), ends AS (
    SELECT doc_id, count(*)::INT AS n_tokens, arg_min(id, place) AS first_id, arg_max(id, place) AS last_id
    FROM encoded
    GROUP BY doc_id
)
SELECT doc_id, n_tokens, opening.v AS first_vector, closing.v AS last_vector, mean_vector
FROM ends JOIN means USING (doc_id)
JOIN numbered AS opening ON opening.id = first_id
JOIN numbered AS closing ON closing.id = last_id
