-- Hit bytes per day and client_src_ip_addr.
SELECT date_day, client_src_ip_addr, CAST(SUM(reply_size) AS BIGINT) AS hit_traffic
FROM access_log WHERE squid_request_status LIKE '%HIT'
GROUP BY date_day, client_src_ip_addr
ORDER BY date_day NULLS FIRST, client_src_ip_addr NULLS FIRST
