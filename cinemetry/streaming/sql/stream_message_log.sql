SELECT message_id, topic, device_id, payload, epoch_us(received_at) / 1e6 AS received_at, qos
FROM ${accepted_messages}
