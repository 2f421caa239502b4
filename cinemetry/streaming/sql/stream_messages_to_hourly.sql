WITH readings AS (
    SELECT device_id,
           max(number) FILTER (key = 'temperature') AS temperature,
           max(number) FILTER (key = 'timestamp') AS seconds
    FROM ${payload_members}
    GROUP BY device_id, payload
)
SELECT device_id,
       date_trunc('hour', make_timestamp(floor(seconds)::BIGINT * 1000000)) AS hour_start,
       count(*) AS reading_count, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM readings
WHERE temperature IS NOT NULL AND seconds BETWEEN 0 AND 4102444800
GROUP BY device_id, hour_start
