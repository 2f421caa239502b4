SELECT key AS field,
       count(*) AS message_count,
       count(DISTINCT device_id) AS device_count,
       min(received_at) AS first_at,
       max(received_at) AS last_at
FROM ${payload_members}
GROUP BY key
