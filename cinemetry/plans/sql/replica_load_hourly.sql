WITH requests AS (
    SELECT date_trunc('hour', requested_at) AS hour_start,
           coalesce(served_by, 'unknown') AS replica,
           error_text,
           count(*) OVER (PARTITION BY replica, date_trunc('minute', requested_at)) AS in_minute
    FROM (SELECT DISTINCT * FROM api_requests)
)
SELECT hour_start, replica AS served_by,
       count(*) AS request_count,
       count(error_text) AS error_count,
       max(in_minute) AS peak_per_minute,
       count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS load_share
FROM requests
GROUP BY hour_start, replica
