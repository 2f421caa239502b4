WITH gaps AS (
    SELECT device_id, received_at,
           received_at - lag(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS gap
    FROM sensor_readings
),
numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY device_id ORDER BY received_at) AS session_no
    FROM gaps
)
SELECT device_id, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS reading_count
FROM numbered
GROUP BY device_id, session_no
