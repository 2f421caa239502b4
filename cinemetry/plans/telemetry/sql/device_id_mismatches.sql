SELECT device_id, value ->> '$' AS claimed_id,
       count(*) AS message_count, min(received_at) AS first_at, max(received_at) AS last_at
FROM ${payload_members}
WHERE key = 'device_id' AND type = 'VARCHAR' AND claimed_id <> device_id
GROUP BY device_id, claimed_id
