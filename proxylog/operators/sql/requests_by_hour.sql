-- Requests, bytes and hits per day and hour of the stored time of day.
SELECT date_day, CAST(substr(date_time, 1, 2) AS INTEGER) AS hour,
  COUNT(*) AS requests, CAST(SUM(reply_size) AS BIGINT) AS traffic,
  COUNT(*) FILTER (WHERE squid_request_status LIKE '%HIT') AS hit_requests
FROM access_log
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
