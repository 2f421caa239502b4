WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY device_id ORDER BY measured_at, reading_id)
           - row_number() OVER (PARTITION BY device_id, temperature ORDER BY measured_at, reading_id) AS island
    FROM ${first_deliveries}
    WHERE measured_at IS NOT NULL AND isfinite(temperature)
)
SELECT device_id,
       first(reading_id ORDER BY measured_at, reading_id) AS first_reading_id,
       temperature,
       min(measured_at) AS started_at,
       max(measured_at) AS ended_at,
       count(*) AS reading_count
FROM islands
GROUP BY device_id, temperature, island
HAVING count(*) >= 10
