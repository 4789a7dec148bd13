WITH fields AS (
    SELECT file_name, line_no,
        string_split(
            array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(raw_line), '..')], ''), chr(9)
        ) AS field
    FROM gdp_lines
    WHERE line_no > 1 AND octet_length(raw_line) > 0
), gdp AS (
    SELECT field[1] AS country, replace(field[6], ',', '')::DOUBLE AS gdp_per_capita
    FROM fields
    WHERE len(field) = 7 AND regexp_full_match(replace(field[6], ',', ''), '[0-9]+(\.[0-9]+)?')
    QUALIFY row_number() OVER (PARTITION BY field[1] ORDER BY file_name DESC, line_no DESC) = 1
), satisfaction AS (
    SELECT country, min(obs_value) AS life_satisfaction
    FROM wellbeing
    WHERE inequality_code = 'TOT' AND indicator_name = 'Life satisfaction' AND isfinite(obs_value)
    GROUP BY country
    HAVING count(DISTINCT obs_value) = 1
), known AS (
    SELECT * FROM gdp JOIN satisfaction USING (country)
), nearest AS (
    SELECT asked.country, asked.gdp_per_capita, known.country AS neighbour, known.life_satisfaction,
        row_number() OVER (
            PARTITION BY asked.country ORDER BY abs(asked.gdp_per_capita - known.gdp_per_capita), known.country
        ) AS rank_no
    FROM (SELECT * FROM gdp ANTI JOIN satisfaction USING (country)) AS asked LEFT JOIN known ON true
    QUALIFY rank_no <= 3
)
SELECT country, gdp_per_capita,
    coalesce(list(neighbour ORDER BY rank_no) FILTER (neighbour IS NOT NULL), []) AS neighbours,
    avg(life_satisfaction) AS predicted
FROM nearest
GROUP BY country, gdp_per_capita
