SELECT DISTINCT *, if(endpoint = '/api/visits', 'visits', 'visit_count') AS counter_name
FROM api_requests
WHERE endpoint IN ('/api/visits', '/api/count')
