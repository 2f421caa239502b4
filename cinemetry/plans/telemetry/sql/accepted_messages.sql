SELECT message_id, topic, device_id, text AS payload, received_at, qos
FROM ${screened_messages}
WHERE outcome = 'accepted'
