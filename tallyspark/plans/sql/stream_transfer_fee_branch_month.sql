done_ AS (SELECT 1)
SELECT c.ketoan_coso, CAST(date_trunc('month', s.created_at) AS DATE) AS month, count(*) AS transfers,
       sum(0.1 * coalesce(s.is_price, 0)) AS fee
FROM sst s JOIN closed c ON c.ketoan_id = s.ketoan_id
WHERE s.status = 7 AND c.ketoan_coso IS NOT NULL GROUP BY ALL
