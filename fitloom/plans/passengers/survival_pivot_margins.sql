SELECT coalesce(bucket::VARCHAR, 'All') AS age_bucket, coalesce(aboard::VARCHAR, 'All') AS relatives,
    count(*) AS n, avg(survived) AS survival_rate, max(fare) FILTER (isfinite(fare)) AS max_fare
FROM (
    SELECT *, (floor(age / 15) * 15)::HUGEINT AS bucket, sibsp::BIGINT + parch AS aboard
    FROM passengers
    WHERE isfinite(age) AND survived IS NOT NULL AND sibsp IS NOT NULL AND parch IS NOT NULL
)
GROUP BY CUBE (bucket, aboard)
