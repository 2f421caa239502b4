-- Every message with its outcome. DuckDB's parser lets trailing commas pass, so they are looked for apart.
WITH decoded AS (
    SELECT *, try(decode(payload)) AS text, coalesce(string_split(topic, '/')[3], 'unknown') AS device_id
    FROM sensor_messages
)
SELECT *,
       CASE WHEN topic <> 'edge/sensors' AND NOT starts_with(topic, 'edge/sensors/') THEN 'ignored'
            WHEN text IS NULL THEN 'invalid_utf8'
            WHEN NOT json_valid(text)
                 OR regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]') THEN 'invalid_json'
            ELSE 'accepted'
       END AS outcome
FROM decoded
