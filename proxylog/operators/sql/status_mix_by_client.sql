SELECT client_src_ip_addr, squid_request_status, count(*) AS requests, CAST(sum(reply_size) AS BIGINT) AS traffic
FROM access_log
GROUP BY client_src_ip_addr, squid_request_status
