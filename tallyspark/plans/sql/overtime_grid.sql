done_ AS (SELECT 1)
SELECT id_gg, ho_va_ten, working_status, weekday, shift, status, day_part, weekend FROM grid
