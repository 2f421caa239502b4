WITH numbered AS (
    SELECT *,
           count(*) FILTER (error_text IS NULL)
               OVER (PARTITION BY counter_name ORDER BY requested_at, request_id) AS hits
    FROM ${counter_requests}
)
SELECT counter_name,
       arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       min(requested_at) AS started_at,
       max(requested_at) AS ended_at,
       count(*) AS lost_hits
FROM numbered
WHERE error_text IS NOT NULL
GROUP BY counter_name, hits
HAVING lost_hits >= 3
