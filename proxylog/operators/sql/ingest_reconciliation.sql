-- Per segment: distinct lines, extra copies, and ignored / rejected / accepted lines.
WITH c AS (SELECT log_file, line_no, value, COUNT(*) AS copies FROM log_lines GROUP BY ALL),
f AS (SELECT *, regexp_extract_all(substr(value, 2), '[^ \t\n\x0B\f\r]+') AS fs FROM c),
k AS (
  SELECT log_file, copies,
    CASE WHEN value NOT LIKE 'L%' THEN 'ignored'
         WHEN len(fs) = 12
          AND regexp_full_match(fs[1], '[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(fs[1] AS DECIMAL(15,3)) < 253402300800
          AND regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) IS NOT NULL
          AND regexp_full_match(fs[6], '[+-]?[0-9]+') AND TRY_CAST(fs[6] AS BIGINT) IS NOT NULL
         THEN 'accepted' ELSE 'rejected' END AS kind
  FROM f
)
SELECT log_file, COUNT(*) AS lines, CAST(SUM(copies - 1) AS BIGINT) AS redelivered,
  COUNT(*) FILTER (WHERE kind = 'ignored') AS ignored,
  COUNT(*) FILTER (WHERE kind = 'rejected') AS rejected,
  COUNT(*) FILTER (WHERE kind = 'accepted') AS accepted
FROM k GROUP BY log_file ORDER BY log_file
