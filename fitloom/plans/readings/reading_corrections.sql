WITH versions AS (
    SELECT
        station_id,
        local_time,
        arg_min(temperature, reading_id) AS original,
        arg_max(temperature, reading_id) AS corrected
    FROM readings
    WHERE local_time IS NOT NULL AND isfinite(temperature)
    GROUP BY ALL
    HAVING count(DISTINCT reading_id) > 1
)
SELECT
    *,
    abs(corrected - original) <= 0.25 AS is_confirmed,
    sign(corrected - original) * greatest(abs(corrected - original) - 0.25, 0) AS excess_change
FROM versions
