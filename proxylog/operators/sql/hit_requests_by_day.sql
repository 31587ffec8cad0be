-- Cache hits per day.
SELECT date_day, COUNT(*) AS hit_requests
FROM access_log WHERE squid_request_status LIKE '%HIT'
GROUP BY date_day ORDER BY date_day NULLS FIRST
