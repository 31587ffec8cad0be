-- Daily totals over distinct summary rows plus raw rows.
WITH s AS (SELECT DISTINCT * FROM log_summary),
u AS (
  SELECT date_day, squid_request_status, num_requests AS n, traffic_bytes AS b FROM s
  UNION ALL
  SELECT date_day, squid_request_status, 1, reply_size FROM access_log
)
SELECT date_day, CAST(SUM(n) AS BIGINT) AS total_requests, CAST(SUM(b) AS BIGINT) AS total_traffic,
  CAST(COALESCE(SUM(n) FILTER (WHERE squid_request_status LIKE '%HIT'), 0) AS BIGINT) AS hit_requests,
  CAST(SUM(b) FILTER (WHERE squid_request_status LIKE '%HIT') AS BIGINT) AS hit_traffic
FROM u GROUP BY date_day ORDER BY date_day NULLS FIRST
