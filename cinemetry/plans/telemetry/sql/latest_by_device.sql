SELECT device_id, 'device:latest:' || device_id AS state_key, message_id, payload, received_at
FROM ${accepted_messages}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY received_at DESC, message_id DESC) = 1
