SELECT coalesce(site, 'unknown') AS site,
       time_bucket(INTERVAL 15 MINUTES, measured_at) - INTERVAL 15 MINUTES * slide AS window_start,
       count(*) AS reading_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM sensor_readings LEFT JOIN devices USING (device_id), range(4) AS slides(slide)
WHERE measured_at IS NOT NULL AND temperature BETWEEN 15 AND 35
GROUP BY ALL
