done_ AS (SELECT 1)
SELECT id_gg, ho_va_ten, working_status, lop_cn, lop_id, shift, phanloai, weekday, day_part, weekend,
       hours, rate_day, rate_evening, rate_weekend, rate_assistant, pay
FROM matched WHERE status = 'out'
