-- Requests and bytes per day and cache result code.
SELECT date_day, squid_request_status, COUNT(*) AS requests, CAST(SUM(reply_size) AS BIGINT) AS traffic
FROM access_log GROUP BY date_day, squid_request_status
ORDER BY date_day NULLS FIRST, squid_request_status NULLS FIRST
