SELECT station_id, reading_id, local_time, CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
    received_at,
    CASE
        WHEN received_at < '2024-10-20' THEN 'kept'
        WHEN min(received_at) OVER (PARTITION BY station_id) < '2024-10-20' THEN 'updated'
        ELSE 'inserted'
    END AS change_kind
FROM readings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY received_at DESC, reading_id DESC) = 1
