WITH tokens AS (
    SELECT doc_id, unnest(range(len(found)))::INT AS place, unnest(found) AS token
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS found FROM documents)
), vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token)::INT AS rank_no
    FROM tokens
    GROUP BY token
    QUALIFY rank_no <= 49999
), encoded AS (
    SELECT doc_id, place, token, coalesce(rank_no, 0) AS id FROM tokens LEFT JOIN vocabulary USING (token)
), centres AS (
    SELECT doc_id, place, id, lag(id) OVER in_text AS earlier, lead(id) OVER in_text AS later
    FROM encoded
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, place AS token_position, unnest([-1, 1]) AS context_offset, id AS centre_id,
    unnest([earlier, later]) AS context_id
FROM centres
WHERE earlier IS NOT NULL AND later IS NOT NULL
