SELECT device_id, logged, rejected, payload AS latest_payload, received_at AS latest_received_at
FROM (
    SELECT device_id, count(*) FILTER (outcome = 'accepted') AS logged,
           count(*) FILTER (outcome <> 'accepted') AS rejected
    FROM ${screened_messages}
    WHERE outcome <> 'ignored'
    GROUP BY device_id
)
LEFT JOIN ${latest_by_device} USING (device_id)
