done_ AS (SELECT 1)
SELECT ketoan_coso, total_students FROM active_orders
