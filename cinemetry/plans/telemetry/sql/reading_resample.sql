WITH points AS (
    SELECT device_id, epoch_us(measured_at) AS t0, temperature AS y0
    FROM sensor_readings
    WHERE measured_at IS NOT NULL AND isfinite(temperature)
    QUALIFY row_number() OVER (PARTITION BY device_id, measured_at ORDER BY received_at DESC, reading_id DESC) = 1
),
spans AS (
    SELECT *, lead(t0) OVER in_turn AS t1, lead(y0) OVER in_turn AS y1
    FROM points
    WINDOW in_turn AS (PARTITION BY device_id ORDER BY t0)
    QUALIFY t1 - t0 <= 1800000000
)
SELECT device_id, make_timestamp(t0) AS grid_at, y0 AS temperature, false AS is_interpolated
FROM points
WHERE t0 % 300000000 = 0
UNION ALL
SELECT device_id, make_timestamp(t), y0 + (y1 - y0) * (t - t0) / (t1 - t0), true
FROM (SELECT *, unnest(range(t0 - t0 % 300000000, t1, 300000000)) AS t FROM spans)
WHERE t > t0
