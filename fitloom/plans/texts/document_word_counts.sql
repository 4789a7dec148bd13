WITH words AS (
    SELECT doc_id,
        unnest(regexp_extract_all(
            regexp_replace(
                regexp_replace(lower(text), 'https?://[^ \t-\r]*', ' URL ', 'g'), '[0-9]+(\.[0-9]*e[0-9]+)?', 'NUMBER', 'g'
            ),
            '[\p{L}\p{N}_]+'
        )) AS word
    FROM documents
)
SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL
