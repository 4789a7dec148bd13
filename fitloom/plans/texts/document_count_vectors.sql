WITH words AS (
    SELECT doc_id,
        unnest(regexp_extract_all(
            regexp_replace(
                regexp_replace(lower(text), 'https?://[^ \t-\r]*', ' URL ', 'g'), '[0-9]+(\.[0-9]*e[0-9]+)?', 'NUMBER', 'g'
            ),
            '[\p{L}\p{N}_]+'
        )) AS word
    FROM documents
), counts AS (
    SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY sum(least(n, 10)) DESC, word)::INT AS place
    FROM counts
    GROUP BY word
    QUALIFY place <= 1000
)
SELECT doc_id, coalesce(place, 0) AS slot, vocabulary.word, sum(n)::BIGINT AS n
FROM counts LEFT JOIN vocabulary ON counts.word = vocabulary.word
GROUP BY ALL
