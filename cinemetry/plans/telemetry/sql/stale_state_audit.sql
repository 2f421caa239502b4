WITH arrivals AS (
    SELECT *, max(measured_at) OVER (PARTITION BY device_id ORDER BY received_at, reading_id) AS newest_so_far
    FROM sensor_readings
    WHERE measured_at IS NOT NULL
)
SELECT device_id,
       count(*) AS reading_count,
       count(*) FILTER (newest_so_far > measured_at) AS out_of_order_count,
       last(reading_id ORDER BY received_at, reading_id) AS last_arrived_id,
       last(reading_id ORDER BY measured_at, received_at, reading_id) AS newest_id,
       last_arrived_id <> newest_id AS is_stale
FROM arrivals
GROUP BY device_id
