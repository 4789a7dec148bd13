WITH tickets AS (
    SELECT passenger_id, regexp_extract_all(ticket, '(?s).') AS symbols FROM passengers WHERE ticket IS NOT NULL
), layout AS (
    SELECT list_sort(list_distinct(flatten(list(symbols)))) AS alphabet, max(len(symbols))::INT AS n_steps FROM tickets
)
SELECT passenger_id, len(symbols)::INT AS seq_length, n_steps,
    [[if(symbols[step + 1] = symbol, 1, 0)::TINYINT FOR symbol IN alphabet] FOR step IN range(n_steps)] AS encoded
FROM tickets, layout
