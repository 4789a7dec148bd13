WITH series AS (
    SELECT DISTINCT reading_id, station_id, local_time, temperature
    FROM readings
    WHERE local_time IS NOT NULL AND isfinite(temperature)
), runs AS (
    SELECT reading_id, station_id,
        list(temperature) OVER (
            PARTITION BY station_id ORDER BY local_time, reading_id ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING
        ) AS run
    FROM series
)
SELECT reading_id, station_id, run[1:20] AS inputs, run[2:21] AS targets FROM runs WHERE len(run) = 21
