WITH series AS (
    SELECT DISTINCT reading_id, station_id, local_time, temperature
    FROM readings
    WHERE local_time IS NOT NULL AND isfinite(temperature)
), observed AS (
    SELECT station_id, local_time::DATE AS local_date, hour(local_time) AS h, avg(temperature) AS t FROM series GROUP BY ALL
), grid AS (
    SELECT station_id, local_date, h, t,
        last_value(t IGNORE NULLS) OVER back AS t0, max(if(t IS NULL, NULL, h)) OVER back AS h0,
        last_value(t IGNORE NULLS) OVER ahead AS t1, min(if(t IS NULL, NULL, h)) OVER ahead AS h1
    FROM (SELECT DISTINCT station_id, local_date, unnest(range(24)) AS h FROM observed)
    LEFT JOIN observed USING (station_id, local_date, h)
    WINDOW back AS (PARTITION BY station_id, local_date ORDER BY h),
        ahead AS (PARTITION BY station_id, local_date ORDER BY h DESC)
)
SELECT station_id, local_date, count(t)::INT AS n_observed,
    list(coalesce(t, t0 + (t1 - t0) * (h - h0) / (h1 - h0), t0) ORDER BY h) AS hourly
FROM grid
GROUP BY ALL
