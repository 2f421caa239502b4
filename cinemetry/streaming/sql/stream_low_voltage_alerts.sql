WITH stretches AS (
    SELECT *,
           count(*) FILTER (voltage >= 4.6) OVER (PARTITION BY device_id ORDER BY received_at, reading_id) AS recoveries
    FROM sensor_readings
    WHERE isfinite(voltage)
),
alerting AS (
    SELECT *
    FROM stretches
    QUALIFY min(voltage) OVER (PARTITION BY device_id, recoveries ORDER BY received_at, reading_id) < 4.5
),
closings AS (
    SELECT device_id, recoveries - 1 AS recoveries, received_at AS closed_at FROM stretches WHERE voltage >= 4.6
)
SELECT first(reading_id ORDER BY received_at, reading_id) AS opened_by,
       device_id, min(received_at) AS opened_at, closed_at, count(*) AS reading_count, min(voltage) AS min_voltage
FROM alerting LEFT JOIN closings USING (device_id, recoveries)
GROUP BY device_id, recoveries, closed_at
