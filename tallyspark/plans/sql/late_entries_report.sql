both_ AS (
  SELECT 'attendance' AS source, date_created, created_at FROM att
  UNION ALL SELECT 'lesson_details', date_created, created_at FROM les)
SELECT source, CAST(date_trunc('month', date_created) AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE created_at > date_created + INTERVAL $lag_days DAY) AS late_rows,
       max(epoch_us(created_at) - epoch_us(date_created)) / 3600000000.0 AS max_lag_hours
FROM both_ GROUP BY ALL
