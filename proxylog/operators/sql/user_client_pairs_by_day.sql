-- Authenticated user and address pairs per day, with request counts.
SELECT date_day, username, client_src_ip_addr, COUNT(*) AS requests
FROM access_log
WHERE username IS NOT NULL AND username <> '-' AND client_src_ip_addr IS NOT NULL
GROUP BY date_day, username, client_src_ip_addr
ORDER BY date_day NULLS FIRST, username, client_src_ip_addr
