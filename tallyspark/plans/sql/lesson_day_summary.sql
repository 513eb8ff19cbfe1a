days AS (
  SELECT lop_id, gv_id, CAST(date_created AS DATE) AS day, giohoc, coalesce(price, 0) AS price,
         date_created = date_trunc('day', date_created) AS at_midnight
  FROM les)
SELECT lop_id, gv_id, day, count(*) AS lesson_rows, coalesce(sum(giohoc), 0) AS hours, sum(price) AS revenue,
       coalesce(sum(price) FILTER (WHERE at_midnight), 0) AS midnight_revenue
FROM days GROUP BY ALL
