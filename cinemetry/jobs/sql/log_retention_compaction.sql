SELECT message_id, device_id, received_at,
       if(received_at >= max(received_at) OVER () - INTERVAL 24 HOURS, 'recent', 'latest') AS kept_as
FROM ${accepted_messages}
QUALIFY kept_as = 'recent' OR row_number() OVER (PARTITION BY device_id ORDER BY received_at DESC, message_id DESC) = 1
