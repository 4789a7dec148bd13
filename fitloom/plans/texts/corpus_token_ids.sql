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
)
SELECT doc_id, coalesce(list(id ORDER BY place) FILTER (id IS NOT NULL), []) AS token_ids,
    count(*) FILTER (id = 0)::INT AS n_unknown,
    coalesce(string_agg(if(id = 0, 'UNK', token), ' ' ORDER BY place), '') AS decoded
FROM documents LEFT JOIN encoded USING (doc_id)
GROUP BY doc_id
