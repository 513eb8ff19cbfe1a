done_ AS (SELECT 1)
SELECT lop_cn, revenue, total_students, total_classes, revenue_per_student, revenue_per_class FROM per_unit
