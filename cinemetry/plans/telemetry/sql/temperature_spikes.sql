SELECT reading_id, device_id, measured_at, temperature,
       avg(temperature) OVER history AS recent_mean,
       (temperature - avg(temperature) OVER history) / sqrt(var_pop(temperature) OVER history + 0.05) AS z_score
FROM ${first_deliveries}
WHERE measured_at IS NOT NULL AND isfinite(temperature)
WINDOW history AS (PARTITION BY device_id ORDER BY measured_at, reading_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 20 AND abs(z_score) > 5.000001
