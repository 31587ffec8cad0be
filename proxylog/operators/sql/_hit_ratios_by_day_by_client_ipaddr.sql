-- Each client_src_ip_addr's hits and hit bytes over the whole day's requests and bytes,
-- NULL where undefined or for a NULL day or client_src_ip_addr.
WITH pairs AS (SELECT DISTINCT date_day, client_src_ip_addr FROM access_log),
hits AS (
  SELECT date_day, client_src_ip_addr, COUNT(*) AS h, SUM(reply_size) AS hb
  FROM access_log WHERE squid_request_status LIKE '%HIT' GROUP BY date_day, client_src_ip_addr
),
days AS (
  SELECT date_day, COUNT(*) AS n, SUM(reply_size) AS b
  FROM access_log WHERE date_day IS NOT NULL GROUP BY date_day
)
SELECT p.date_day, p.client_src_ip_addr,
  CAST(CAST((h.h::HUGEINT * 2000000 + d.n::HUGEINT) // NULLIF(2 * d.n::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS request_hit_ratio,
  CAST(CAST((h.hb::HUGEINT * 2000000 + d.b::HUGEINT) // NULLIF(2 * d.b::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS byte_hit_ratio
FROM pairs p
LEFT JOIN hits h ON h.date_day = p.date_day AND h.client_src_ip_addr = p.client_src_ip_addr
LEFT JOIN days d ON d.date_day = p.date_day
ORDER BY p.date_day NULLS FIRST, p.client_src_ip_addr NULLS FIRST
