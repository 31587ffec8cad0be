-- One row per day: counts (0 when none), byte sums (NULL when none), ratios.
WITH d AS (
  SELECT date_day,
    COUNT(*) AS total_requests,
    COUNT(*) FILTER (WHERE squid_request_status LIKE '%HIT') AS hit_requests,
    COUNT(*) FILTER (WHERE squid_request_status LIKE '%MISS') AS miss_requests,
    SUM(reply_size) AS t,
    SUM(reply_size) FILTER (WHERE squid_request_status LIKE '%HIT') AS h,
    SUM(reply_size) FILTER (WHERE squid_request_status = 'TCP_DENIED') AS dn,
    SUM(reply_size) FILTER (WHERE squid_request_status = 'TCP_DENIED' OR squid_request_status LIKE '%HIT') AS s
  FROM access_log GROUP BY date_day
)
SELECT date_day, total_requests, hit_requests, miss_requests,
  CAST(t AS BIGINT) AS total_traffic, CAST(h AS BIGINT) AS hit_traffic,
  CAST(dn AS BIGINT) AS denied_traffic, CAST(s AS BIGINT) AS saved_traffic_bytes,
  CASE WHEN date_day IS NULL THEN CAST(0 AS DECIMAL(38,4)) ELSE
  COALESCE(CAST(CAST((hit_requests::HUGEINT * 2000000 + total_requests::HUGEINT) // NULLIF(2 * total_requests::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)), CAST(0 AS DECIMAL(38,4))) END AS request_hit_ratio,
  CASE WHEN date_day IS NULL THEN CAST(0 AS DECIMAL(38,4)) ELSE
  COALESCE(CAST(CAST((h::HUGEINT * 2000000 + t::HUGEINT) // NULLIF(2 * t::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)), CAST(0 AS DECIMAL(38,4))) END AS byte_hit_ratio
FROM d ORDER BY date_day NULLS FIRST
