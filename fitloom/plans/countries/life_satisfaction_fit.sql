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
), ranked AS (
    SELECT country, gdp_per_capita, life_satisfaction,
        row_number() OVER (ORDER BY gdp_per_capita, country) - 1 AS gdp_position,
        gdp_position NOT IN (0, 1, 6, 8, 33, 34, 35) AS in_sample
    FROM gdp JOIN satisfaction USING (country)
), line AS (
    SELECT regr_slope(life_satisfaction, gdp_per_capita) AS slope,
        regr_intercept(life_satisfaction, gdp_per_capita) AS intercept
    FROM ranked
    WHERE in_sample
    HAVING count(DISTINCT gdp_per_capita) > 1
)
SELECT ranked.*, intercept + slope * gdp_per_capita AS predicted, intercept + slope * 22587 AS predicted_new
FROM ranked LEFT JOIN line ON true
