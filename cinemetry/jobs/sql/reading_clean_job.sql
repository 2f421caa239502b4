WITH leads AS (SELECT *, epoch_us(measured_at) - epoch_us(received_at) AS lead FROM ${first_deliveries}),
ranked AS (
    SELECT device_id, lead, count(*) OVER (PARTITION BY device_id ORDER BY lead) AS reached,
           count(*) OVER (PARTITION BY device_id) AS total
    FROM leads WHERE lead IS NOT NULL
),
offsets AS (SELECT device_id, min(lead) AS clock_offset FROM ranked WHERE 100 * reached >= 95 * total GROUP BY ALL),
judged AS (SELECT *, abs(lead - clock_offset) <= 7 * 86400e6 AS is_credible FROM leads LEFT JOIN offsets USING (device_id))
SELECT reading_id, device_id, seq,
       CASE WHEN is_credible THEN measured_at - to_microseconds(clock_offset) ELSE received_at END AS event_at,
       CASE WHEN is_credible THEN 'device' ELSE 'gateway' END AS time_source,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
       CASE WHEN isfinite(voltage) THEN voltage END AS voltage
FROM judged
