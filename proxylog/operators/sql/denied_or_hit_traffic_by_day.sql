-- Hit or denied bytes per day.
SELECT date_day, CAST(SUM(reply_size) AS BIGINT) AS saved_traffic_bytes
FROM access_log
WHERE squid_request_status = 'TCP_DENIED' OR squid_request_status LIKE '%HIT'
GROUP BY date_day ORDER BY date_day NULLS FIRST
