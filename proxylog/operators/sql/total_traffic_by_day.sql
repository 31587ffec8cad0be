-- Bytes per day.
SELECT date_day, CAST(SUM(reply_size) AS BIGINT) AS total_traffic
FROM access_log GROUP BY date_day ORDER BY date_day NULLS FIRST
