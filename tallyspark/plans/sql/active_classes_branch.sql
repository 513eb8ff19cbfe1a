done_ AS (SELECT 1)
SELECT lop_cn, total_classes FROM active_classes
