-- Client days above the client's mean daily bytes plus three population deviations.
WITH d AS (
  SELECT client_src_ip_addr, date_day, SUM(reply_size) AS total_traffic FROM access_log
  WHERE date_day IS NOT NULL AND client_src_ip_addr IS NOT NULL AND reply_size IS NOT NULL
  GROUP BY client_src_ip_addr, date_day
),
s AS (
  SELECT client_src_ip_addr, COUNT(*) AS days, AVG(CAST(total_traffic AS DOUBLE)) AS m,
    STDDEV_POP(CAST(total_traffic AS DOUBLE)) AS sd
  FROM d GROUP BY client_src_ip_addr
)
SELECT d.client_src_ip_addr, d.date_day, CAST(d.total_traffic AS BIGINT) AS total_traffic,
  (d.total_traffic - s.m) / s.sd AS z_score
FROM d JOIN s USING (client_src_ip_addr)
WHERE s.days >= 7 AND s.sd > 0 AND d.total_traffic > s.m + 3 * s.sd
ORDER BY 1, 2
