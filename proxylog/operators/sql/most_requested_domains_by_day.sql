-- Per day, domains with more than 100 requests.
SELECT date_day, request_url, COUNT(*) AS num_requests
FROM access_log GROUP BY date_day, request_url
HAVING COUNT(*) > 100
ORDER BY date_day NULLS FIRST, num_requests DESC, request_url NULLS FIRST
