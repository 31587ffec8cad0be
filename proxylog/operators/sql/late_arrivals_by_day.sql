-- A row is late when an earlier-arrived row (smaller id) has a later day.
WITH r AS (
  SELECT id, date_day,
    MAX(date_day) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM access_log WHERE date_day IS NOT NULL
)
SELECT date_day, COUNT(*) AS requests,
  COUNT(*) FILTER (WHERE seen > date_day) AS late_requests,
  CAST(COALESCE(MAX(CASE WHEN seen > date_day THEN seen - date_day END), 0) AS INTEGER) AS max_days_late
FROM r GROUP BY date_day ORDER BY date_day
