branch_rows AS (
  SELECT CAST(u.lop_cn AS VARCHAR) AS branch, u.revenue AS attendance_revenue,
         coalesce(f.transfer_fee, 0) AS transfer_fee, d.completed_revenue,
         u.revenue + coalesce(f.transfer_fee, 0) + d.completed_revenue AS total_revenue
  FROM per_unit u
  LEFT JOIN fee_branch f ON f.ketoan_coso = u.lop_cn
  JOIN (SELECT ketoan_coso, sum(value) AS completed_revenue FROM completed GROUP BY ketoan_coso) d
    ON d.ketoan_coso = u.lop_cn)
SELECT branch, format('{:,.0f}', attendance_revenue), format('{:,.0f}', transfer_fee),
       format('{:,.0f}', completed_revenue), format('{:,.0f}', total_revenue)
FROM branch_rows WHERE branch = '$branch'
