WITH received AS (
    SELECT DISTINCT reading_id, station_id, date_trunc('hour', received_at) AS hour_start FROM readings
),
spans AS (
    SELECT min(hour_start) AS first_hour, max(hour_start) AS last_hour FROM received GROUP BY station_id
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM received
),
counted AS (
    SELECT
        hour_start,
        row_number() OVER (ORDER BY hour_start) - 1 AS hour_no,
        count(reading_id) AS n_readings,
        count(DISTINCT station_id) AS n_reporting,
        (SELECT count(*) FROM spans WHERE hour_start BETWEEN first_hour AND last_hour) AS n_in_service
    FROM hours LEFT JOIN received USING (hour_start)
    GROUP BY hour_start
)
SELECT *, n_in_service - n_reporting AS n_silent, n_reporting / nullif(n_in_service, 0) AS coverage FROM counted
