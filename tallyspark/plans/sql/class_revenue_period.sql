rows_ AS (
  SELECT * FROM les WHERE date_created >= CAST(DATE '$start' AS TIMESTAMP)
    AND date_created < CAST(DATE '$end' + INTERVAL 1 DAY AS TIMESTAMP))
SELECT r.lop_id, c.lop_cn, count(*) AS lesson_rows, sum(r.giohoc) AS hours, sum(coalesce(r.price, 0)) AS revenue,
       count(DISTINCT r.ketoan_id) AS contracts, count(DISTINCT r.gv_id) AS teachers
FROM rows_ r LEFT JOIN classes c ON c.lop_id = r.lop_id
GROUP BY r.lop_id, c.lop_cn
