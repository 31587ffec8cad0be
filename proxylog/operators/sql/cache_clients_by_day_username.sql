-- Distinct (day, user) pairs, '-' included.
SELECT DISTINCT date_day, username
FROM access_log
ORDER BY date_day NULLS FIRST, username NULLS FIRST
