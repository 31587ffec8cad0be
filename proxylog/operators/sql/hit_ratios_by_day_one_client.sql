-- For each day, its lowest known client address and that address's hits
-- and hit bytes over the whole day's requests and bytes, 0 where undefined.
WITH lowest AS (
  SELECT date_day, MIN(client_src_ip_addr) AS client_src_ip_addr
  FROM access_log WHERE date_day IS NOT NULL AND client_src_ip_addr IS NOT NULL
  GROUP BY date_day
),
hits AS (
  SELECT date_day, client_src_ip_addr, COUNT(*) AS h, SUM(reply_size) AS hb
  FROM access_log WHERE squid_request_status LIKE '%HIT' GROUP BY date_day, client_src_ip_addr
),
days AS (
  SELECT date_day, COUNT(*) AS n, SUM(reply_size) AS b FROM access_log GROUP BY date_day
)
SELECT l.date_day, l.client_src_ip_addr,
  COALESCE(CAST(CAST((h.h::HUGEINT * 2000000 + d.n::HUGEINT) // NULLIF(2 * d.n::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)), CAST(0 AS DECIMAL(38,4))) AS request_hit_ratio,
  COALESCE(CAST(CAST((h.hb::HUGEINT * 2000000 + d.b::HUGEINT) // NULLIF(2 * d.b::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)), CAST(0 AS DECIMAL(38,4))) AS byte_hit_ratio
FROM lowest l
LEFT JOIN hits h ON h.date_day = l.date_day AND h.client_src_ip_addr = l.client_src_ip_addr
LEFT JOIN days d ON d.date_day = l.date_day
ORDER BY l.date_day
