-- Each required column and whether access_log has it (names without case).
WITH req(pos, column_name) AS (VALUES
  (1, 'id'), (2, 'time_since_epoch'), (3, 'response_time'), (4, 'client_src_ip_addr'),
  (5, 'squid_request_status'), (6, 'http_status_code'), (7, 'reply_size'), (8, 'request_method'),
  (9, 'request_url'), (10, 'username'), (11, 'squid_hier_status'), (12, 'server_ip_addr'), (13, 'mime_type'))
SELECT column_name, EXISTS (
  SELECT 1 FROM information_schema.columns c
  WHERE c.table_name = 'access_log' AND lower(c.column_name) = lower(req.column_name)
) AS present
FROM req ORDER BY pos
