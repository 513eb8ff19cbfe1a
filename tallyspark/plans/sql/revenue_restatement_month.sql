known AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS place
                 FROM lesson_details WHERE updated_at < TIMESTAMP '$as_of' + INTERVAL 1 DAY) WHERE place = 1),
parts AS (
  SELECT lop_id, gv_id, date_created, coalesce(price, 0) AS was, 0 AS is_now, 0 AS late FROM known
  UNION ALL
  SELECT lop_id, gv_id, date_created, 0, coalesce(price, 0),
         CASE WHEN id IN (SELECT id FROM known) THEN 0 ELSE coalesce(price, 0) END FROM les)
SELECT c.lop_cn, CAST(date_trunc('month', p.date_created) AS DATE) AS month, sum(was) AS revenue_then,
       sum(is_now) AS revenue_now, sum(late) AS late_revenue, sum(is_now) - sum(was) - sum(late) AS corrected_revenue
FROM parts p JOIN classes c ON c.lop_id = p.lop_id
WHERE c.lop_cn IS NOT NULL AND p.gv_id IS NOT NULL AND p.date_created < TIMESTAMP '$as_of' + INTERVAL 1 DAY
GROUP BY 1, 2
