WITH figures AS (
    SELECT country, indicator_code, inequality_code, min(obs_value) AS figure
    FROM wellbeing
    WHERE isfinite(obs_value)
    GROUP BY ALL
    HAVING count(DISTINCT obs_value) = 1
), by_sex AS (
    SELECT * FROM wellbeing WHERE inequality_code IN ('MN', 'WMN')
), labels AS (
    SELECT * FROM (SELECT DISTINCT country FROM by_sex), (SELECT DISTINCT indicator_code FROM by_sex)
)
SELECT country, indicator_code,
    max(figure) FILTER (inequality_code = 'MN') AS men,
    max(figure) FILTER (inequality_code = 'WMN') AS women,
    women - men AS gap,
    coalesce(women, 0) - coalesce(men, 0) AS gap_filled,
    max(figure) FILTER (inequality_code = 'TOT') AS everyone
FROM labels LEFT JOIN figures USING (country, indicator_code)
GROUP BY country, indicator_code
