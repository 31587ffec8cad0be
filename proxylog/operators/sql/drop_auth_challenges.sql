-- Ids of rows that are not a TCP_DENIED answered 407.
SELECT id FROM access_log
WHERE NOT (COALESCE(squid_request_status = 'TCP_DENIED', FALSE) AND COALESCE(http_status_code = '407', FALSE))
