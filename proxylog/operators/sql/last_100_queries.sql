-- The 100 rows with the highest id, newest first.
SELECT * FROM access_log ORDER BY id DESC LIMIT 100
