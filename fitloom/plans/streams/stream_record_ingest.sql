WITH lines AS (
    SELECT DISTINCT file_name, line_no,
        [if(trim(part, ' ') = '', '-1', trim(part, ' ')) FOR part IN string_split(raw_line, ',')] AS field
    FROM record_lines
    WHERE line_no > 1
), judged AS (
    SELECT *,
        coalesce(
            len(field) = 3
            AND list_bool_and([
                regexp_full_match(part, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                    AND coalesce(isfinite(TRY_CAST(part AS DOUBLE)), false)
                FOR part IN field[1:2]
            ])
            AND regexp_full_match(field[3], '[+-]?[0-9]+') AND TRY_CAST(field[3] AS INT) IS NOT NULL,
            false
        ) AS is_valid
    FROM lines
)
SELECT file_name, line_no, is_valid, CASE WHEN is_valid THEN field[1:2]::DOUBLE[] END AS features,
    CASE WHEN is_valid THEN field[3]::INT END AS target
FROM judged
