rpb AS (
  SELECT s.id AS staff_id, s.fullname, c.lop_cn, sum(l.price0) AS revenue
  FROM lesson_period l JOIN staff s ON s.id = l.gv_id JOIN classes c ON c.lop_id = l.lop_id
  WHERE c.lop_cn IS NOT NULL GROUP BY s.id, s.fullname, c.lop_cn)
SELECT staff_id, fullname, lop_cn, revenue FROM rpb
