-- Successful GET misses by proxy and full URL, with all sizes but the first.
WITH l AS (SELECT DISTINCT log_file, line_no, value FROM log_lines WHERE value LIKE 'L%'),
f AS (SELECT *, regexp_extract_all(substr(value, 2), '[^ \t\n\x0B\f\r]+') AS fs FROM l),
ok AS (
  SELECT split_part(log_file, '/', 1) AS proxy, fs[8] AS url, CAST(fs[6] AS BIGINT) AS size,
    ROW_NUMBER() OVER (PARTITION BY split_part(log_file, '/', 1), fs[8] ORDER BY log_file, line_no) AS nth
  FROM f
  WHERE len(fs) = 12
    AND regexp_full_match(fs[1], '[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(fs[1] AS DECIMAL(15,3)) < 253402300800
    AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(fs[6], '[+-]?[0-9]+') AND TRY_CAST(fs[6] AS BIGINT) IS NOT NULL
    AND fs[7] = 'GET' AND fs[5] = '200' AND fs[4] LIKE '%MISS'
)
SELECT proxy, url, COUNT(*) AS fetches, CAST(COALESCE(SUM(size) FILTER (nth > 1), 0) AS BIGINT) AS refetched_traffic
FROM ok GROUP BY proxy, url HAVING COUNT(*) > 1
