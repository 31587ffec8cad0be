-- Bytes per day and username.
SELECT date_day, username, CAST(SUM(reply_size) AS BIGINT) AS total_traffic
FROM access_log GROUP BY date_day, username
ORDER BY date_day NULLS FIRST, username NULLS FIRST
