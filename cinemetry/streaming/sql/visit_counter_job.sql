SELECT counter_name, count(*) AS hits
FROM ${counter_requests}
WHERE error_text IS NULL
GROUP BY counter_name
