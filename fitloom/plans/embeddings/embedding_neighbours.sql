WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), directed AS (
    SELECT * FROM vectors WHERE len([x FOR x IN v IF x != 0]) > 0
)
SELECT a.vec_id,
    row_number() OVER (PARTITION BY a.vec_id ORDER BY list_cosine_similarity(a.v, b.v) DESC, b.vec_id)::INT AS rank_no,
    b.vec_id AS neighbour_id, list_cosine_similarity(a.v, b.v) AS cosine
FROM directed AS a JOIN directed AS b ON a.vec_id != b.vec_id
QUALIFY rank_no <= 8
