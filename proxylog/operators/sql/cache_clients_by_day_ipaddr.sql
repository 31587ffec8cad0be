-- Distinct (day, client address) pairs.
SELECT DISTINCT date_day, client_src_ip_addr
FROM access_log
ORDER BY date_day NULLS FIRST, client_src_ip_addr NULLS FIRST
