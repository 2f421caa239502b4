WITH steps AS (
    SELECT device_id, seq - lag(seq) OVER (PARTITION BY device_id ORDER BY measured_at, seq) AS rise
    FROM (SELECT DISTINCT device_id, measured_at, seq FROM sensor_readings WHERE measured_at IS NOT NULL AND seq > 0)
)
SELECT device_id,
       count(*) AS reading_count,
       count(*) FILTER (rise <= 0) AS restart_count,
       count(*) FILTER (rise > 1) AS gap_count,
       coalesce(sum(rise - 1) FILTER (rise > 1), 0)::BIGINT AS lost_count
FROM steps
GROUP BY device_id
