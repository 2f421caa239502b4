SELECT DISTINCT device_id, seq, measured_at,
       nullif(temperature, 'NaN') AS temperature, nullif(humidity, 'NaN') AS humidity, nullif(voltage, 'NaN') AS voltage
FROM sensor_readings
