SELECT *
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY device_id, seq, measured_at ORDER BY received_at, reading_id) = 1
