SELECT device_id, measure,
       count(*) FILTER (value BETWEEN low AND high) AS ok_count,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
       count(*) FILTER (value < low) AS low_count,
       count(*) FILTER (value > high AND NOT isnan(value)) AS high_count
FROM (FROM sensor_readings UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, humidity, voltage)))
JOIN ${normal_ranges} USING (measure)
GROUP BY device_id, measure
