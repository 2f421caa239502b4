WITH calls AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY client_addr ORDER BY requested_at) AS pause
    FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint = '/api/compute')
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 2 MINUTES) OVER (PARTITION BY client_addr ORDER BY requested_at) AS burst
    FROM calls
)
SELECT client_addr, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS request_count
FROM numbered
GROUP BY client_addr, burst
HAVING request_count >= 20
