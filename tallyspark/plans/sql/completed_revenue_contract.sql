done_ AS (SELECT 1)
SELECT ketoan_id, hv_id, ketoan_coso, date_end, bought, used, "left", value FROM completed
