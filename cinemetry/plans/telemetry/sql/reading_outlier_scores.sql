WITH fits AS (
    SELECT device_id, avg(temperature) AS t0, avg(humidity) AS h0,
           var_samp(temperature) AS tt, var_samp(humidity) AS hh, covar_samp(temperature, humidity) AS th
    FROM sensor_readings
    WHERE temperature BETWEEN 15 AND 35 AND humidity BETWEEN 40 AND 80
    GROUP BY device_id
    HAVING count(*) >= 30 AND count(DISTINCT temperature) > 1 AND count(DISTINCT humidity) > 1
       AND abs(corr(temperature, humidity)) <= 0.999
)
SELECT reading_id, device_id, temperature, humidity,
       (hh * (temperature - t0) ** 2 - 2 * th * (temperature - t0) * (humidity - h0) + tt * (humidity - h0) ** 2)
       / (tt * hh - th * th) AS outlier_score
FROM sensor_readings JOIN fits USING (device_id)
WHERE isfinite(temperature) AND isfinite(humidity) AND outlier_score > 25
