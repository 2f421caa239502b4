SELECT device_id, grain, date_trunc(grain, measured_at) AS period_start, measure,
       count(*) AS value_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (FROM ${first_deliveries} UNPIVOT (value FOR measure IN (temperature, humidity, voltage))),
     unnest(['hour', 'day']) AS grains(grain)
WHERE measured_at IS NOT NULL AND isfinite(value)
GROUP BY ALL
