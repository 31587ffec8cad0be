-- Denied bytes per day.
SELECT date_day, CAST(SUM(reply_size) AS BIGINT) AS denied_traffic
FROM access_log WHERE squid_request_status = 'TCP_DENIED'
GROUP BY date_day ORDER BY date_day NULLS FIRST
