SELECT message_id, device_id,
       max(try_cast(value AS BIGINT)) FILTER (key = 'seq' AND type IN ('BIGINT', 'UBIGINT')) AS seq,
       max(number) FILTER (key = 'temperature') AS temperature,
       max(number) FILTER (key = 'humidity') AS humidity,
       max(number) FILTER (key = 'voltage') AS voltage,
       epoch_ms(round(1000 * max(number) FILTER (key = 'timestamp' AND number BETWEEN 0 AND 4102444800))::BIGINT)
           AS measured_at
FROM ${payload_members}
GROUP BY message_id, device_id
HAVING bool_or(key IN ('temperature', 'humidity', 'voltage'))
