WITH changes AS (
    SELECT *
    FROM ${accepted_messages}
    QUALIFY payload IS DISTINCT FROM lag(payload) OVER (PARTITION BY device_id ORDER BY received_at, message_id)
)
SELECT device_id, row_number() OVER in_turn AS version_no, message_id,
       received_at AS valid_from, lead(received_at) OVER in_turn AS valid_to
FROM changes
WINDOW in_turn AS (PARTITION BY device_id ORDER BY received_at, message_id)
