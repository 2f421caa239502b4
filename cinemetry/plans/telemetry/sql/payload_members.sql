-- The top-level members of accepted objects; of a repeated key, the last.
SELECT message_id, device_id, payload, received_at, member.key, member.type, member.value,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(member.value AS DOUBLE))
            THEN try_cast(member.value AS DOUBLE) END AS number
FROM ${accepted_messages}, json_each(payload) AS member
WHERE regexp_matches(payload, '^\s*\{')
QUALIFY row_number() OVER (PARTITION BY message_id, member.key ORDER BY member.id DESC) = 1
