WITH series AS (
    SELECT DISTINCT reading_id, station_id, local_time, temperature
    FROM readings
    WHERE local_time IS NOT NULL AND isfinite(temperature)
), bins AS (
    SELECT station_id, time_bucket(INTERVAL 2 HOURS, local_time) AS bin_start, count(*) AS n,
        avg(temperature) AS mean_temperature, min(temperature) AS min_temperature
    FROM series
    GROUP BY ALL
), grid AS (
    SELECT station_id, unnest(generate_series(min(bin_start), max(bin_start), INTERVAL 2 HOURS)) AS bin_start
    FROM bins
    GROUP BY station_id
)
SELECT station_id, bin_start, coalesce(n, 0) AS n, mean_temperature, min_temperature
FROM grid LEFT JOIN bins USING (station_id, bin_start)
