tr AS (
  SELECT c.ketoan_coso, CAST(date_trunc('month', s.created_at) AS DATE) AS month, s.is_price
  FROM sst s JOIN con c ON c.ketoan_id = s.ketoan_id WHERE s.status = 7)
SELECT ketoan_coso, month, count(*) AS transfers, coalesce(sum(is_price), 0) AS transferred,
       0.1 * coalesce(sum(is_price), 0) AS fee
FROM tr GROUP BY ketoan_coso, month
