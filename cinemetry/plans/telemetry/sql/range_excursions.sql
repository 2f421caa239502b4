WITH sided AS (
    SELECT *, CASE WHEN value < low THEN 'low' WHEN value > high THEN 'high' END AS side
    FROM (FROM ${first_deliveries} UNPIVOT (value FOR measure IN (temperature, humidity, voltage)))
    JOIN ${normal_ranges} USING (measure)
    WHERE measured_at IS NOT NULL AND isfinite(value)
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY device_id, measure ORDER BY measured_at, reading_id)
           - row_number() OVER (PARTITION BY device_id, measure, side ORDER BY measured_at, reading_id) AS island
    FROM sided
)
SELECT device_id, measure,
       first(reading_id ORDER BY measured_at, reading_id) AS first_reading_id,
       side,
       min(measured_at) AS started_at,
       max(measured_at) AS ended_at,
       count(*) AS reading_count,
       if(side = 'low', min(value), max(value)) AS peak_value
FROM islands
WHERE side IS NOT NULL
GROUP BY device_id, measure, side, island
