-- Top 100 domains by bytes (NULL sums last); ties by domain, NULL first.
SELECT request_url, CAST(b AS BIGINT) AS traffic_bytes,
  CAST(CAST((b::HUGEINT * 20000 + 1024) // 2048 AS DECIMAL(38,4)) * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS traffic_kb,
  CAST(CAST((b::HUGEINT * 20000 + 1048576) // 2097152 AS DECIMAL(38,4)) * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS traffic_mb
FROM (SELECT request_url, SUM(reply_size) AS b FROM access_log GROUP BY request_url)
ORDER BY b DESC NULLS LAST, request_url ASC NULLS FIRST
LIMIT 100
