-- Top 100 domains by requests; ties by domain, NULL first.
SELECT request_url, COUNT(*) AS num_requests
FROM access_log GROUP BY request_url
ORDER BY num_requests DESC, request_url ASC NULLS FIRST
LIMIT 100
