-- Accepted lines' URLs and domains: authority unless empty or '0', else scheme.
WITH l AS (SELECT DISTINCT log_file, line_no, value FROM log_lines WHERE value LIKE 'L%'),
f AS (SELECT *, regexp_extract_all(substr(value, 2), '[^ \t\n\x0B\f\r]+') AS fs FROM l),
ok AS (
  SELECT log_file, line_no, fs[8] AS url FROM f
  WHERE len(fs) = 12
    AND regexp_full_match(fs[1], '[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(fs[1] AS DECIMAL(15,3)) < 253402300800
    AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(fs[6], '[+-]?[0-9]+') AND TRY_CAST(fs[6] AS BIGINT) IS NOT NULL
)
SELECT log_file, line_no, url,
  COALESCE(
    CASE WHEN regexp_extract(url, '^(?:([^:/?#]+):)?(?://([^/?#]*))?', 2) NOT IN ('', '0')
         THEN regexp_extract(url, '^(?:([^:/?#]+):)?(?://([^/?#]*))?', 2) END,
    NULLIF(regexp_extract(url, '^(?:([^:/?#]+):)?(?://([^/?#]*))?', 1), '')) AS request_url
FROM ok
