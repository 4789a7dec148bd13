WITH series AS (
    SELECT DISTINCT reading_id, station_id, local_time, temperature
    FROM readings
    WHERE local_time IS NOT NULL AND isfinite(temperature)
)
SELECT reading_id, station_id, count(*) OVER so_far AS n_so_far, avg(temperature) OVER so_far AS running_mean
FROM series
WINDOW so_far AS (PARTITION BY station_id ORDER BY local_time, reading_id)
