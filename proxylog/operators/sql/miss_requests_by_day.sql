-- Cache misses per day.
SELECT date_day, COUNT(*) AS miss_requests
FROM access_log WHERE squid_request_status LIKE '%MISS'
GROUP BY date_day ORDER BY date_day NULLS FIRST
