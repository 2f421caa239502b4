SELECT message_id, topic, outcome AS reason, hex(payload) AS payload_hex, received_at
FROM ${screened_messages}
WHERE outcome LIKE 'invalid%'
