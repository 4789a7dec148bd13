WITH cells AS (
    SELECT country, indicator_code AS code,
        count(DISTINCT obs_value) FILTER (isfinite(obs_value)) AS n,
        CASE WHEN n = 1 THEN min(obs_value) FILTER (isfinite(obs_value)) END AS figure
    FROM wellbeing
    WHERE inequality_code = 'TOT'
    GROUP BY country, indicator_code
)
SELECT country,
    max(figure) FILTER (code = 'LIFE_SAT') AS life_sat,
    max(figure) FILTER (code = 'COMMUTE') AS commute,
    max(figure) FILTER (code = 'GREEN') AS green,
    max(figure) FILTER (code = 'NOISE') AS noise,
    max(figure) FILTER (code = 'SAVINGS') AS savings,
    max(figure) FILTER (code = 'WAGES') AS wages,
    max(figure) FILTER (code = 'RENT') AS rent,
    max(figure) FILTER (code = 'SLEEP') AS sleep,
    max(figure) FILTER (code = 'CLINICS') AS clinics,
    max(figure) FILTER (code = 'BOOKS') AS books,
    max(figure) FILTER (code = 'TRUST') AS trust,
    max(figure) FILTER (code = 'THEFT') AS theft,
    max(figure) FILTER (code = 'CLUBS') AS clubs,
    max(figure) FILTER (code = 'HEATING') AS heating,
    max(figure) FILTER (code = 'TRAINING') AS training,
    max(figure) FILTER (code = 'OVERTIME') AS overtime,
    max(figure) FILTER (code = 'TRANSIT') AS transit,
    max(figure) FILTER (code = 'SPORT') AS sport,
    max(figure) FILTER (code = 'HOLIDAYS') AS holidays,
    max(figure) FILTER (code = 'OUTAGES') AS outages,
    max(figure) FILTER (code = 'RECYCLING') AS recycling,
    max(figure) FILTER (code = 'FLOOR_AREA') AS floor_area,
    max(figure) FILTER (code = 'BROADBAND') AS broadband,
    max(figure) FILTER (code = 'CHILDCARE') AS childcare,
    count(*) FILTER (n > 1 AND code IN (
        'LIFE_SAT', 'COMMUTE', 'GREEN', 'NOISE', 'SAVINGS', 'WAGES', 'RENT', 'SLEEP', 'CLINICS', 'BOOKS',
        'TRUST', 'THEFT', 'CLUBS', 'HEATING', 'TRAINING', 'OVERTIME', 'TRANSIT', 'SPORT', 'HOLIDAYS',
        'OUTAGES', 'RECYCLING', 'FLOOR_AREA', 'BROADBAND', 'CHILDCARE'
    ))::INT AS n_conflicts
FROM cells
GROUP BY country
