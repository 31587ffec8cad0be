-- Addresses counted on the day they first appear.
SELECT first_day AS date_day, COUNT(*) AS new_clients FROM (
  SELECT client_src_ip_addr, MIN(date_day) AS first_day FROM access_log
  WHERE date_day IS NOT NULL AND client_src_ip_addr IS NOT NULL
  GROUP BY client_src_ip_addr
) GROUP BY first_day ORDER BY first_day
