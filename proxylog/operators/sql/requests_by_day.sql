-- Requests per day.
SELECT date_day, COUNT(*) AS total_requests
FROM access_log GROUP BY date_day ORDER BY date_day NULLS FIRST
