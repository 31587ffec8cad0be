-- Inner join of daily bytes and daily hit-or-denied bytes, with the saved
-- share as a percentage rounded half up to 4 places.
WITH total AS (
  SELECT date_day, SUM(reply_size) AS t FROM access_log GROUP BY date_day
),
saved AS (
  SELECT date_day, SUM(reply_size) AS s FROM access_log
  WHERE squid_request_status = 'TCP_DENIED' OR squid_request_status LIKE '%HIT'
  GROUP BY date_day
)
SELECT total.date_day, CAST(t AS BIGINT) AS total_traffic, CAST(s AS BIGINT) AS saved_traffic_bytes,
  CAST(CAST((s::HUGEINT * 2000000 + t::HUGEINT) // NULLIF(2 * t::HUGEINT, 0) AS DECIMAL(38,4))
       * CAST(0.0001 AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS saved_bytes_percent
FROM total JOIN saved ON total.date_day = saved.date_day
