SELECT request_id, counter_name,
       CASE WHEN error_text IS NULL
            THEN row_number() OVER (PARTITION BY counter_name, error_text ORDER BY requested_at, request_id)
            WHEN counter_name = 'visits' THEN 0
       END AS counter_value
FROM ${counter_requests}
