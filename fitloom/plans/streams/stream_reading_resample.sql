WITH series AS (
    SELECT DISTINCT reading_id, station_id, local_time, temperature
    FROM readings
    WHERE local_time IS NOT NULL AND isfinite(temperature)
)
SELECT station_id, time_bucket(INTERVAL 2 HOURS, local_time) AS bin_start, count(*) AS n,
    avg(temperature) AS mean_temperature, min(temperature) AS min_temperature
FROM series
GROUP BY ALL
