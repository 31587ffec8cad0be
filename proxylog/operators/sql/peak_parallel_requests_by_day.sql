-- Running totals over each day's starts and ends, one day after the other.
WITH r AS (
  SELECT CAST(time_since_epoch * 1000 AS BIGINT) - response_time AS s, CAST(time_since_epoch * 1000 AS BIGINT) AS e
  FROM access_log WHERE time_since_epoch IS NOT NULL AND response_time >= 0
),
d AS (SELECT s, e, UNNEST(RANGE(CAST(FLOOR(s / 86400000) AS BIGINT), CAST(FLOOR(e / 86400000) AS BIGINT) + 1)) AS day FROM r),
c AS (
  SELECT day, GREATEST(s, day * 86400000) AS moment, 1 AS more FROM d
  UNION ALL SELECT day, e + 1, -1 FROM d WHERE e + 1 < (day + 1) * 86400000
),
g AS (SELECT day, moment, SUM(SUM(more)) OVER (PARTITION BY day ORDER BY moment) AS n FROM c GROUP BY day, moment)
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS date_day, CAST(MAX(n) AS BIGINT) AS peak_requests,
  CAST(ARG_MAX(moment, (n, -moment)) / 1000 AS DECIMAL(15, 3)) AS peak_at
FROM g GROUP BY day
