-- Hits per day and username.
SELECT date_day, username, COUNT(*) AS hit_requests
FROM access_log WHERE squid_request_status LIKE '%HIT'
GROUP BY date_day, username
ORDER BY date_day NULLS FIRST, username NULLS FIRST
