WITH hours AS (
    SELECT device_id, site, date_trunc('hour', measured_at) AS hour_start, avg(temperature) AS own
    FROM sensor_readings JOIN devices USING (device_id)
    WHERE measured_at IS NOT NULL AND temperature BETWEEN 15 AND 35 AND site IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, median(own) OVER peers AS level
    FROM hours
    WINDOW peers AS (PARTITION BY site, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT device_id, site, count(*) AS hour_count, avg(own) AS own_temperature, avg(level) AS site_temperature
FROM compared
GROUP BY device_id, site
