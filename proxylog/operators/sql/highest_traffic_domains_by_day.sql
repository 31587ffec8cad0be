-- Per day, domains with more than 5,000,000 bytes.
SELECT date_day, request_url, CAST(b AS BIGINT) AS traffic_bytes,
  CAST(CAST((b::HUGEINT * 20000 + 1024) // 2048 AS DECIMAL(38,4)) * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS traffic_kb,
  CAST(CAST((b::HUGEINT * 20000 + 1048576) // 2097152 AS DECIMAL(38,4)) * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS traffic_mb
FROM (SELECT date_day, request_url, SUM(reply_size) AS b FROM access_log GROUP BY date_day, request_url)
WHERE b > 5000000
ORDER BY date_day NULLS FIRST, b DESC, request_url NULLS FIRST
