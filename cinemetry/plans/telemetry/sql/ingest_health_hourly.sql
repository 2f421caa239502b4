SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS received,
       count(*) FILTER (outcome = 'ignored') AS ignored,
       count(*) FILTER (outcome LIKE 'invalid%') AS rejected,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       sum(if(outcome = 'accepted', octet_length(payload), 0))::BIGINT AS accepted_bytes,
       count(DISTINCT device_id) FILTER (outcome = 'accepted') AS device_count
FROM ${screened_messages}
GROUP BY hour_start
