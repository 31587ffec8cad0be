-- Per day and address: requests, bytes, hits, hit bytes, denials.
SELECT date_day, client_src_ip_addr,
  COUNT(*) AS requests,
  CAST(SUM(reply_size) AS BIGINT) AS traffic,
  COUNT(*) FILTER (WHERE squid_request_status LIKE '%HIT') AS hit_requests,
  CAST(SUM(reply_size) FILTER (WHERE squid_request_status LIKE '%HIT') AS BIGINT) AS hit_traffic,
  COUNT(*) FILTER (WHERE squid_request_status = 'TCP_DENIED') AS denied_requests
FROM access_log GROUP BY date_day, client_src_ip_addr
ORDER BY date_day NULLS FIRST, client_src_ip_addr NULLS FIRST
