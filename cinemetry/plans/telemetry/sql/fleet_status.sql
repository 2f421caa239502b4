WITH seen AS (
    SELECT device_id, count(*) AS readings, max(received_at) AS last_seen_at FROM sensor_readings GROUP BY device_id
)
SELECT device_id, site, coalesce(readings, 0) AS reading_count, last_seen_at,
       CASE WHEN devices.device_id IS NULL THEN 'unregistered'
            WHEN readings IS NULL THEN 'never_seen'
            WHEN (epoch_us(max(last_seen_at) OVER ()) - epoch_us(last_seen_at)) / 1e6
                 > 3 * if(isfinite(interval_s) AND interval_s > 0, interval_s, 1) THEN 'silent'
            ELSE 'active'
       END AS status
FROM devices FULL JOIN seen USING (device_id)
