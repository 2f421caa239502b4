WITH leads AS (
    SELECT device_id, floor((epoch_us(measured_at) - epoch_us(received_at)) / 1000000 + 0.5)::BIGINT AS lead
    FROM sensor_readings
    WHERE measured_at IS NOT NULL
),
offsets AS (
    SELECT device_id, count(*) AS reading_count, list(lead ORDER BY lead)[(9 * count(*) + 9) // 10] AS offset_s
    FROM leads
    GROUP BY device_id
)
SELECT *, CASE WHEN offset_s > 30 THEN 'ahead' WHEN offset_s < -30 THEN 'behind' ELSE 'in_step' END AS verdict
FROM offsets
