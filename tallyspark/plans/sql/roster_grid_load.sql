all_cells AS (
  SELECT * FROM (SELECT id_gg, ho_va_ten, working_status, d_aff, COLUMNS('^t[2-8]_ca[1-6]$$') FROM ros)
  UNPIVOT INCLUDE NULLS (v FOR cell IN (COLUMNS('^t[2-8]_ca[1-6]$$'))))
SELECT id_gg, ho_va_ten, working_status, d_aff AS date_affected,
       CAST(substr(cell, 2, 1) AS INTEGER) - 2 AS weekday, CAST(substr(cell, 6, 1) AS INTEGER) AS shift,
       CASE WHEN v = '0' THEN 'in' WHEN v = 'a' THEN 'out' END AS status,
       CASE WHEN CAST(substr(cell, 6, 1) AS INTEGER) <= 4 THEN 'Sáng' ELSE 'Tối' END AS day_part,
       CASE WHEN CAST(substr(cell, 2, 1) AS INTEGER) >= 7 THEN 'weekend' ELSE 'weekdays' END AS weekend
FROM all_cells
