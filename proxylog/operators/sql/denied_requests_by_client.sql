-- Refusals per address, split into 407 challenges and 403 refusals.
SELECT client_src_ip_addr, COUNT(*) AS denied_requests,
  COUNT(*) FILTER (WHERE http_status_code = '407') AS auth_challenges,
  COUNT(*) FILTER (WHERE http_status_code = '403') AS forbidden,
  MIN(date_day) AS first_day, MAX(date_day) AS last_day
FROM access_log WHERE squid_request_status = 'TCP_DENIED'
GROUP BY client_src_ip_addr ORDER BY client_src_ip_addr NULLS FIRST
