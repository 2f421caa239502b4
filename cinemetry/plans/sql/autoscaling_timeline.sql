WITH requests AS (SELECT DISTINCT *, date_trunc('minute', requested_at) AS minute_start FROM api_requests),
minutes AS (
    SELECT minute_start, count(*) AS request_count, count_if(endpoint = '/api/compute')::BIGINT AS load_test_count
    FROM requests GROUP BY ALL
),
active AS (
    SELECT minutes.*, count(DISTINCT served_by) AS active_replicas
    FROM minutes JOIN requests
      ON requests.minute_start BETWEEN minutes.minute_start - INTERVAL 4 MINUTE AND minutes.minute_start
    GROUP BY ALL
)
SELECT *, active_replicas - lag(active_replicas) OVER (ORDER BY minute_start) AS replica_change,
       active_replicas >= 4 AS at_maximum
FROM active
