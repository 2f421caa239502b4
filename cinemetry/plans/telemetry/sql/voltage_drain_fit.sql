WITH points AS (
    SELECT device_id, voltage,
           (epoch_us(received_at) - max(epoch_us(received_at)) OVER (PARTITION BY device_id)) / 3600e6 AS hours
    FROM ${first_deliveries}
    WHERE voltage BETWEEN 4.5 AND 5.5
)
SELECT device_id,
       count(*) AS reading_count,
       regr_intercept(voltage, hours) AS voltage_now,
       regr_intercept(voltage, hours) + regr_slope(voltage, hours) * 168 AS voltage_in_week
FROM points
GROUP BY device_id
HAVING count(*) >= 10 AND min(hours) <= -6
