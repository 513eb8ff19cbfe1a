month_terms AS (
  SELECT date_trunc('month', d) AS m, count(*) FILTER (WHERE isodow(d) <> 7) AS w_in
  FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) g(d) GROUP BY 1),
month_full AS (
  SELECT t.m, t.w_in, (SELECT count(*) FROM generate_series(t.m, last_day(t.m), INTERVAL 1 DAY) g(d)
                       WHERE isodow(d) <> 7) AS w_all
  FROM month_terms t)
SELECT p.id_gg, p.ho_va_ten, p.working_status, p.level, p.tong_luong, p.rate_day, p.rate_evening,
       p.rate_weekend, p.rate_assistant,
       round_even((SELECT sum(p.tong_luong * w_in / w_all) FROM month_full), 0) AS salary_prorated
FROM prorated p
