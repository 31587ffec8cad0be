-- The ten most requested domains of each day, ties by domain with NULL first.
SELECT date_day, CAST(day_rank AS INTEGER) AS day_rank, request_url, num_requests FROM (
  SELECT date_day, request_url, COUNT(*) AS num_requests,
    ROW_NUMBER() OVER (PARTITION BY date_day ORDER BY COUNT(*) DESC, request_url ASC NULLS FIRST) AS day_rank
  FROM access_log GROUP BY date_day, request_url
) WHERE day_rank <= 10
ORDER BY date_day NULLS FIRST, day_rank
