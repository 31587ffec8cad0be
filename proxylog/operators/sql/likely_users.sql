-- For each request without a user, the greatest earlier sighting by time and id.
WITH seen AS (
  SELECT client_src_ip_addr AS ip, time_since_epoch AS t, id, username FROM access_log
  WHERE client_src_ip_addr IS NOT NULL AND time_since_epoch IS NOT NULL AND username IS NOT NULL AND username <> '-'
    AND NOT (COALESCE(squid_request_status = 'TCP_DENIED', FALSE) AND COALESCE(http_status_code = '407', FALSE))
),
latest AS (SELECT ip, t, ARG_MAX(username, id) AS username FROM seen GROUP BY ip, t)
SELECT a.id, l.username AS likely_user, l.t AS known_at
FROM (SELECT * FROM access_log WHERE username = '-') a
ASOF LEFT JOIN latest l ON a.client_src_ip_addr = l.ip AND a.time_since_epoch >= l.t
