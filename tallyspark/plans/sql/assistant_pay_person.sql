done_ AS (SELECT 1)
SELECT id_gg, ho_va_ten, sum(hours) AS assistant_hours, sum(rate_assistant * hours) AS assistant_pay
FROM matched WHERE phanloai = 0 AND status <> 'out' GROUP BY id_gg, ho_va_ten
