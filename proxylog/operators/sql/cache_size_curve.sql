-- Hits of a least-recently-used cache per proxy and capacity, by comparing every
-- repeated request with all requests since the previous one for its URL.
WITH l AS (SELECT DISTINCT log_file, line_no, value FROM log_lines WHERE value LIKE 'L%'),
f AS (SELECT *, regexp_extract_all(substr(value, 2), '[^ \t\n\x0B\f\r]+') AS fs FROM l),
ok AS (
  SELECT split_part(log_file, '/', 1) AS proxy, fs[8] AS url, CAST(fs[6] AS BIGINT) AS size,
    ROW_NUMBER() OVER (PARTITION BY split_part(log_file, '/', 1) ORDER BY log_file, line_no) AS pos
  FROM f
  WHERE len(fs) = 12
    AND regexp_full_match(fs[1], '[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(fs[1] AS DECIMAL(15,3)) < 253402300800
    AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(fs[6], '[+-]?[0-9]+') AND TRY_CAST(fs[6] AS BIGINT) IS NOT NULL
    AND fs[7] = 'GET' AND fs[4] <> 'TCP_DENIED'
),
r AS (
  SELECT proxy, pos, MAX(size) OVER (PARTITION BY proxy, url) AS size,
    LAG(pos) OVER (PARTITION BY proxy, url ORDER BY pos) AS prev
  FROM ok
),
needed AS (
  SELECT a.proxy, a.pos, a.size + COALESCE(SUM(b.size), 0) AS bytes
  FROM r a LEFT JOIN r b
    ON b.proxy = a.proxy AND b.pos > a.prev AND b.pos < a.pos AND COALESCE(b.prev, 0) < a.prev
  WHERE a.prev IS NOT NULL
  GROUP BY a.proxy, a.pos, a.size
)
SELECT r.proxy, c.capacity_mb, COUNT(*) AS requests, COUNT(*) FILTER (n.bytes <= c.capacity_mb * 1048576::BIGINT) AS hits
FROM r LEFT JOIN needed n USING (proxy, pos)
CROSS JOIN (SELECT UNNEST([10, 100, 1000, 10000])::INTEGER AS capacity_mb) c
GROUP BY r.proxy, c.capacity_mb
