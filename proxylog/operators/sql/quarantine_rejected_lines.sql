-- Distinct request lines with the wrong field count or an unreadable number.
WITH l AS (SELECT DISTINCT log_file, line_no, value FROM log_lines WHERE value LIKE 'L%'),
f AS (SELECT *, regexp_extract_all(substr(value, 2), '[^ \t\n\x0B\f\r]+') AS fs FROM l)
SELECT log_file, line_no, value,
  CASE WHEN len(fs) <> 12 THEN 'field_count' ELSE 'bad_number' END AS reason
FROM f
WHERE len(fs) <> 12
   OR NOT (regexp_full_match(fs[1], '[0-9]+(\.[0-9]{1,3})?') AND TRY_CAST(fs[1] AS DECIMAL(15,3)) < 253402300800)
   OR NOT (regexp_full_match(fs[2], '[+-]?[0-9]+') AND TRY_CAST(fs[2] AS INTEGER) IS NOT NULL)
   OR NOT (regexp_full_match(fs[6], '[+-]?[0-9]+') AND TRY_CAST(fs[6] AS BIGINT) IS NOT NULL)
