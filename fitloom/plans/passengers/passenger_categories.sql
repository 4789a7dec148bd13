WITH cells AS (
    SELECT passenger_id,
        unnest(['pclass', 'sibsp', 'sex', 'embarked', 'cabin', 'ticket']) AS column_name,
        unnest([pclass::VARCHAR, sibsp::VARCHAR, sex, embarked, cabin, ticket]) AS category,
        unnest([pclass, sibsp]) AS number
    FROM passengers
)
SELECT column_name, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    row_number() OVER (PARTITION BY column_name ORDER BY number, category) - 1 AS sorted_code,
    row_number() OVER (PARTITION BY column_name ORDER BY min(passenger_id)) - 1 AS first_seen_code,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, number, category) = 1 AS is_mode
FROM cells
WHERE category IS NOT NULL
GROUP BY column_name, category, number
