WITH fields AS (
    SELECT file_name, line_no,
        string_split(
            array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_line), '..')], ''), chr(9)
        ) AS field
    FROM gdp_lines
    WHERE line_no > 1 AND octet_length(raw_line) > 0
), judged AS (
    SELECT *,
        CASE
            WHEN len(field) != 7 THEN 'malformed'
            WHEN regexp_full_match(replace(field[6], ',', ''), '[0-9]+(\.[0-9]+)?') THEN 'ok'
            WHEN field[6] IN ('', 'n/a') THEN 'missing'
            ELSE 'malformed'
        END AS status
    FROM fields
)
SELECT file_name, line_no, status,
    CASE WHEN status != 'malformed' THEN field[1] END AS country,
    CASE WHEN status = 'ok' THEN replace(field[6], ',', '')::DOUBLE END AS gdp_per_capita,
    CASE WHEN status != 'malformed' AND regexp_full_match(field[7], '[0-9]{4}') THEN field[7]::INT END AS estimates_after
FROM judged
