WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(
        [array_to_string(words[start : start + 9], ' ') FOR start IN generate_series(1, greatest(len(words) - 9, 1))]
    ) AS passage
    FROM split
    WHERE is_item AND len(words) > 0
),
document_windows AS (
    SELECT id, width, unnest(generate_series(1, len(words))) AS start, unnest(
        [array_to_string(words[place : place + width - 1], ' ') FOR place IN generate_series(1, len(words))]
    ) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM split WHERE NOT is_item)
),
hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM document_windows JOIN item_windows USING (width, passage)
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
