branch_rows AS (
  SELECT CAST(u.lop_cn AS VARCHAR) AS branch, u.revenue AS attendance_revenue, u.total_students,
         u.total_classes, u.revenue_per_student, u.revenue_per_class,
         coalesce(f.transfer_fee, 0) AS transfer_fee, d.completed_revenue,
         u.revenue + coalesce(f.transfer_fee, 0) + d.completed_revenue AS total_revenue
  FROM per_unit u
  LEFT JOIN fee_branch f ON f.ketoan_coso = u.lop_cn
  JOIN (SELECT ketoan_coso, sum(value) AS completed_revenue FROM completed GROUP BY ketoan_coso) d
    ON d.ketoan_coso = u.lop_cn)
SELECT * FROM branch_rows
UNION ALL
SELECT 'Grand total', sum(attendance_revenue), sum(total_students), sum(total_classes),
       sum(revenue_per_student), sum(revenue_per_class), sum(transfer_fee), sum(completed_revenue),
       sum(total_revenue)
FROM branch_rows
