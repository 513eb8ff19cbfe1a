slots AS (
  SELECT id_gg, ho_va_ten, count(*) FILTER (WHERE status = 'out') AS out_slots,
         count(*) FILTER (WHERE status = 'in') AS in_slots
  FROM grid WHERE id_gg IS NOT NULL GROUP BY id_gg, ho_va_ten),
taught AS (
  SELECT id_gg, ho_va_ten, sum(hours) FILTER (WHERE status = 'out') AS o, sum(hours) FILTER (WHERE status = 'in') AS i
  FROM matched GROUP BY id_gg, ho_va_ten)
SELECT s.id_gg, s.ho_va_ten, s.out_slots, s.in_slots, coalesce(t.o, 0) AS taught_out_hours,
       coalesce(t.i, 0) AS taught_in_hours
FROM slots s LEFT JOIN taught t ON t.id_gg = s.id_gg AND t.ho_va_ten = s.ho_va_ten
