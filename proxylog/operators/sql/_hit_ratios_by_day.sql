-- Daily request and byte hit ratios, NULL where undefined and for the NULL day.
WITH days AS (
  SELECT date_day, COUNT(*) AS n, SUM(reply_size) AS b FROM access_log GROUP BY date_day
),
hits AS (
  SELECT date_day, COUNT(*) AS h, SUM(reply_size) AS hb
  FROM access_log WHERE squid_request_status LIKE '%HIT' GROUP BY date_day
)
SELECT d.date_day,
  CAST(CAST((h.h::HUGEINT * 2000000 + d.n::HUGEINT) // NULLIF(2 * d.n::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS request_hit_ratio,
  CAST(CAST((h.hb::HUGEINT * 2000000 + d.b::HUGEINT) // NULLIF(2 * d.b::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS byte_hit_ratio
FROM days d LEFT JOIN hits h ON h.date_day = d.date_day
ORDER BY d.date_day NULLS FIRST
