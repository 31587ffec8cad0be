-- Sessions by the gap to the client's request before, ordering all its rows.
WITH r AS (
  SELECT client_src_ip_addr, time_since_epoch AS t, reply_size, request_url,
    CASE WHEN time_since_epoch - LAG(time_since_epoch) OVER w <= 1800 THEN 0 ELSE 1 END AS opens
  FROM access_log WHERE client_src_ip_addr IS NOT NULL AND time_since_epoch IS NOT NULL
  WINDOW w AS (PARTITION BY client_src_ip_addr ORDER BY time_since_epoch, id)
),
s AS (
  SELECT *, SUM(opens) OVER (PARTITION BY client_src_ip_addr ORDER BY t RANGE UNBOUNDED PRECEDING) AS session FROM r
)
SELECT client_src_ip_addr, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS requests,
  CAST(SUM(reply_size) AS BIGINT) AS traffic, COUNT(DISTINCT request_url) AS domains
FROM s GROUP BY client_src_ip_addr, session
