WITH deliveries AS (
    SELECT qos,
           CASE WHEN row_number() OVER reading > 1 THEN epoch_us(received_at) - epoch_us(min(received_at) OVER reading) END AS wait
    FROM sensor_readings LEFT JOIN devices USING (device_id)
    WHERE seq IS NOT NULL AND measured_at IS NOT NULL
    WINDOW reading AS (PARTITION BY device_id, seq, measured_at ORDER BY received_at, reading_id)
)
SELECT qos, count(*) - count(wait) AS reading_count, count(wait) AS redelivery_count,
       list_sort(list(wait))[(99 * count(wait) + 99) // 100] AS p99_wait_us, max(wait) AS max_wait_us
FROM deliveries
GROUP BY qos
