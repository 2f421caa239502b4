WITH hours AS (
    SELECT date_trunc('hour', received_at) AS hour_start,
           list_sort(list(epoch_us(received_at) - epoch_us(measured_at))) AS delays
    FROM sensor_readings
    WHERE measured_at IS NOT NULL
    GROUP BY hour_start
)
SELECT hour_start,
       len(delays) AS reading_count,
       len([d FOR d IN delays IF d < 0]) AS negative_count,
       delays[(len(delays) * 50 + 99) // 100] AS p50_us,
       delays[(len(delays) * 95 + 99) // 100] AS p95_us,
       delays[(len(delays) * 99 + 99) // 100] AS p99_us
FROM hours
