WITH figures AS (
    SELECT country, indicator_code, inequality_code, min(obs_value) AS figure
    FROM wellbeing
    WHERE isfinite(obs_value)
    GROUP BY ALL
    HAVING count(DISTINCT obs_value) = 1
), gaps AS (
    SELECT country, lower(indicator_code) AS code,
        max(figure) FILTER (inequality_code = 'HGH') - max(figure) FILTER (inequality_code = 'LW') AS gap
    FROM figures
    GROUP BY country, indicator_code
), countries AS (
    SELECT DISTINCT country
    FROM wellbeing
    WHERE inequality_code IN ('HGH', 'LW') AND indicator_code IN (
        'LIFE_SAT', 'COMMUTE', 'GREEN', 'NOISE', 'SAVINGS', 'WAGES', 'RENT', 'SLEEP', 'CLINICS', 'BOOKS',
        'TRUST', 'THEFT', 'CLUBS', 'HEATING', 'TRAINING', 'OVERTIME', 'TRANSIT', 'SPORT', 'HOLIDAYS',
        'OUTAGES', 'RECYCLING', 'FLOOR_AREA', 'BROADBAND', 'CHILDCARE'
    )
)
SELECT country,
    max(gap) FILTER (code = 'life_sat') AS life_sat,
    max(gap) FILTER (code = 'commute') AS commute,
    max(gap) FILTER (code = 'green') AS green,
    max(gap) FILTER (code = 'noise') AS noise,
    max(gap) FILTER (code = 'savings') AS savings,
    max(gap) FILTER (code = 'wages') AS wages,
    max(gap) FILTER (code = 'rent') AS rent,
    max(gap) FILTER (code = 'sleep') AS sleep,
    max(gap) FILTER (code = 'clinics') AS clinics,
    max(gap) FILTER (code = 'books') AS books,
    max(gap) FILTER (code = 'trust') AS trust,
    max(gap) FILTER (code = 'theft') AS theft,
    max(gap) FILTER (code = 'clubs') AS clubs,
    max(gap) FILTER (code = 'heating') AS heating,
    max(gap) FILTER (code = 'training') AS training,
    max(gap) FILTER (code = 'overtime') AS overtime,
    max(gap) FILTER (code = 'transit') AS transit,
    max(gap) FILTER (code = 'sport') AS sport,
    max(gap) FILTER (code = 'holidays') AS holidays,
    max(gap) FILTER (code = 'outages') AS outages,
    max(gap) FILTER (code = 'recycling') AS recycling,
    max(gap) FILTER (code = 'floor_area') AS floor_area,
    max(gap) FILTER (code = 'broadband') AS broadband,
    max(gap) FILTER (code = 'childcare') AS childcare
FROM countries LEFT JOIN gaps USING (country)
GROUP BY country
