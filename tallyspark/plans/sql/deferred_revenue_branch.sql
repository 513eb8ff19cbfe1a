used AS (
  SELECT ketoan_id, sum(giohoc) AS used FROM les
  WHERE date_created < CAST(DATE '$as_of' + INTERVAL 1 DAY AS TIMESTAMP) GROUP BY ketoan_id),
bal AS (
  SELECT c.ketoan_coso, c.remaining_time - coalesce(u.used, 0) AS "left",
         (c.remaining_time - coalesce(u.used, 0)) * c.ketoan_tientrengio AS left_value
  FROM con c LEFT JOIN used u ON u.ketoan_id = c.ketoan_id
  WHERE c.deleted_at IS NULL AND c.ketoan_active = 1)
SELECT ketoan_coso, count(*) AS open_contracts, sum("left") AS left_hours, sum(left_value) AS deferred_value
FROM bal WHERE "left" > 0 AND ketoan_coso IS NOT NULL GROUP BY ketoan_coso
