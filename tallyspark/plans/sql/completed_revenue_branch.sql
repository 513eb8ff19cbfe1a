done_ AS (SELECT 1)
SELECT ketoan_coso, sum(value) AS completed_revenue FROM completed GROUP BY ketoan_coso
