-- A search through the whole log for the latest request's client and domain.
WITH latest AS (
  SELECT client_src_ip_addr AS client, request_url AS domain FROM access_log
  WHERE client_src_ip_addr IS NOT NULL AND request_url IS NOT NULL ORDER BY id DESC LIMIT 1
)
SELECT a.* FROM access_log a, latest WHERE a.client_src_ip_addr = client OR a.request_url = domain
