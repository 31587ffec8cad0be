-- Bytes per day and client_src_ip_addr.
SELECT date_day, client_src_ip_addr, CAST(SUM(reply_size) AS BIGINT) AS total_traffic
FROM access_log GROUP BY date_day, client_src_ip_addr
ORDER BY date_day NULLS FIRST, client_src_ip_addr NULLS FIRST
