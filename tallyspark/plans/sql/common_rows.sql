WITH
att AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM attendance)
  WHERE rn = 1),
les AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM lesson_details)
  WHERE rn = 1),
con AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ketoan_id ORDER BY updated_at DESC) AS rn FROM contracts)
  WHERE rn = 1),
sst AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM student_statuses)
  WHERE rn = 1),
wdays AS (
  SELECT
    (SELECT count(*) FROM generate_series(DATE '$start', DATE '$end', INTERVAL 1 DAY) g(d)
      WHERE isodow(d) <> 7) AS w_period,
    (SELECT count(*) FROM generate_series(date_trunc('month', DATE '$start'),
                                          last_day(DATE '$start'), INTERVAL 1 DAY) g(d)
      WHERE isodow(d) <> 7) AS w_month),
pay_text AS (
  SELECT
    regexp_replace(nullif(stt, ''), '\.', '', 'g') AS stt,
    regexp_replace(nullif(ma_giao_vien, ''), '\.', '', 'g') AS ma_giao_vien,
    regexp_replace(nullif(ho_va_ten, ''), '\.', '', 'g') AS ho_va_ten,
    id_gg,
    regexp_replace(nullif(che_do, ''), '\.', '', 'g') AS che_do,
    regexp_replace(nullif(bac_giao_vien, ''), '\.', '', 'g') AS bac_giao_vien,
    regexp_replace(nullif(date_affected, ''), '\.', '', 'g') AS date_affected,
    regexp_replace(nullif(luong_hop_dong, ''), '\.', '', 'g') AS luong_hop_dong,
    regexp_replace(nullif(tham_nien, ''), '\.', '', 'g') AS tham_nien,
    regexp_replace(nullif(chuc_danh, ''), '\.', '', 'g') AS chuc_danh,
    regexp_replace(nullif(tong_luong, ''), '\.', '', 'g') AS tong_luong,
    ngay, toi, cuoi_tuan, tro_giang,
    regexp_replace(nullif(bhxh, ''), '\.', '', 'g') AS bhxh,
    regexp_replace(nullif(tong_ngay_nghi_phep, ''), '\.', '', 'g') AS tong_ngay_nghi_phep,
    regexp_replace(nullif(tong_ngay_cong_thuc_te, ''), '\.', '', 'g') AS tong_ngay_cong_thuc_te
  FROM pay_records
  WHERE ma_giao_vien IS NOT NULL AND ma_giao_vien <> ''),
pay_cast AS (
  SELECT *,
    TRY_CAST(stt AS INTEGER) AS c_stt,
    TRY_CAST(try_strptime(date_affected, '%Y-%m-%d') AS DATE) AS c_date,
    TRY_CAST(luong_hop_dong AS DOUBLE) AS c_luong, TRY_CAST(tham_nien AS DOUBLE) AS c_tham,
    TRY_CAST(chuc_danh AS DOUBLE) AS c_chuc, TRY_CAST(tong_luong AS DOUBLE) AS c_tong,
    TRY_CAST(bhxh AS DOUBLE) AS c_bhxh, TRY_CAST(tong_ngay_nghi_phep AS DOUBLE) AS c_nghi,
    TRY_CAST(tong_ngay_cong_thuc_te AS DOUBLE) AS c_cong
  FROM pay_text),
pay AS (
  SELECT c_stt AS stt, ma_giao_vien, ho_va_ten, id_gg, che_do, bac_giao_vien,
         c_date AS date_affected, c_luong AS luong_hop_dong, c_tham AS tham_nien,
         c_chuc AS chuc_danh, c_tong AS tong_luong, ngay, toi, cuoi_tuan, tro_giang,
         c_bhxh AS bhxh, c_nghi AS tong_ngay_nghi_phep, c_cong AS tong_ngay_cong_thuc_te
  FROM pay_cast
  WHERE NOT ((stt IS NOT NULL AND c_stt IS NULL) OR (date_affected IS NOT NULL AND c_date IS NULL)
          OR (luong_hop_dong IS NOT NULL AND c_luong IS NULL) OR (tham_nien IS NOT NULL AND c_tham IS NULL)
          OR (chuc_danh IS NOT NULL AND c_chuc IS NULL) OR (tong_luong IS NOT NULL AND c_tong IS NULL)
          OR (bhxh IS NOT NULL AND c_bhxh IS NULL) OR (tong_ngay_nghi_phep IS NOT NULL AND c_nghi IS NULL)
          OR (tong_ngay_cong_thuc_te IS NOT NULL AND c_cong IS NULL))),
pay_asof AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_gg ORDER BY date_affected DESC, stt DESC) AS rn
    FROM pay WHERE date_affected <= DATE '$end')
  WHERE rn = 1),
prorated AS (
  SELECT coalesce(id_gg, 0) AS id_gg, coalesce(ho_va_ten, '0') AS ho_va_ten,
         coalesce(che_do, '0') AS working_status, coalesce(bac_giao_vien, '0') AS level,
         coalesce(tong_luong, 0) AS tong_luong, coalesce(ngay, 0) AS rate_day,
         coalesce(toi, 0) AS rate_evening, coalesce(cuoi_tuan, 0) AS rate_weekend,
         coalesce(tro_giang, 0) AS rate_assistant,
         round_even(coalesce(tong_luong, 0) * (SELECT w_period FROM wdays)
                    / (SELECT w_month FROM wdays), 0) AS salary_prorated
  FROM pay_asof),
ros AS (
  SELECT *, TRY_CAST(try_strptime(date_affected, '%Y-%m-%d') AS DATE) AS d_aff FROM rosters),
ros_asof AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ho_va_ten ORDER BY d_aff DESC, id_gg DESC NULLS LAST) AS rn
    FROM ros WHERE d_aff <= DATE '$end')
  WHERE rn = 1),
ros_cells AS (SELECT id_gg, ho_va_ten, working_status, COLUMNS('^t[2-8]_ca[1-6]$$') FROM ros_asof),
grid_cells AS (
  SELECT * FROM ros_cells UNPIVOT INCLUDE NULLS (v FOR cell IN (COLUMNS('^t[2-8]_ca[1-6]$$')))),
grid AS (
  SELECT id_gg, ho_va_ten, working_status,
         CAST(substr(cell, 2, 1) AS INTEGER) - 2 AS weekday,
         CAST(substr(cell, 6, 1) AS INTEGER) AS shift,
         CASE WHEN v = '0' THEN 'in' WHEN v = 'a' THEN 'out' END AS status,
         CASE WHEN CAST(substr(cell, 6, 1) AS INTEGER) <= 4 THEN 'Sáng' ELSE 'Tối' END AS day_part,
         CASE WHEN CAST(substr(cell, 2, 1) AS INTEGER) - 2 >= 5 THEN 'weekend' ELSE 'weekdays' END AS weekend
  FROM grid_cells),
att_classed AS (
  SELECT a.*, s.fullname,
    hour(a.created_at) * 60 + minute(a.created_at) AS mday,
    isodow(a.created_at) - 1 AS wday
  FROM att a JOIN staff s ON a.giaovien = s.id
  WHERE a.date_created >= CAST(DATE '$start' AS TIMESTAMP) AND a.date_created <= CAST(DATE '$end' AS TIMESTAMP)),
att_keys AS (
  SELECT giaovien AS staff_id, fullname, phanloai, lop_id, sogio, wday AS weekday,
    CASE WHEN mday >= 1170 THEN 6 WHEN mday >= 1080 THEN 5 WHEN mday >= 930 THEN 4
         WHEN mday >= 810 THEN 3 WHEN mday >= 630 THEN 2 WHEN mday >= 390 THEN 1 END AS shift,
    CASE WHEN mday >= 360 AND mday < 1080 THEN 'Sáng' ELSE 'Tối' END AS day_part,
    CASE WHEN wday >= 5 THEN 'weekend' ELSE 'weekdays' END AS weekend
  FROM att_classed),
hrs AS (
  SELECT k.staff_id, k.fullname, k.shift, k.phanloai, k.weekday, k.day_part, k.weekend, k.lop_id,
         c.lop_cn, k.hours
  FROM (SELECT staff_id, fullname, shift, phanloai, weekday, day_part, weekend, lop_id,
               coalesce(sum(sogio), 0) AS hours
        FROM att_keys
        WHERE staff_id IS NOT NULL AND fullname IS NOT NULL AND shift IS NOT NULL AND phanloai IS NOT NULL
          AND weekday IS NOT NULL AND lop_id IS NOT NULL
        GROUP BY staff_id, fullname, shift, phanloai, weekday, day_part, weekend, lop_id) k
  JOIN classes c ON c.lop_id = k.lop_id),
joined AS (
  SELECT DISTINCT p.id_gg, p.ho_va_ten, p.working_status, h.lop_cn, h.lop_id, h.shift, h.phanloai,
         h.weekday, h.day_part, h.weekend, h.hours, p.rate_day, p.rate_evening, p.rate_weekend,
         p.rate_assistant, p.salary_prorated, g.status
  FROM hrs h
  JOIN prorated p ON h.staff_id = p.id_gg
  JOIN grid g ON g.id_gg = p.id_gg AND g.ho_va_ten = p.ho_va_ten AND g.shift = h.shift
             AND g.weekday = h.weekday AND g.day_part = h.day_part AND g.weekend = h.weekend),
matched AS (
  SELECT id_gg, ho_va_ten, working_status, coalesce(lop_cn, 0) AS lop_cn, lop_id, shift, phanloai,
         weekday, day_part, weekend, coalesce(hours, 0) AS hours, rate_day, rate_evening,
         rate_weekend, rate_assistant, salary_prorated, coalesce(status, '0') AS status,
         CASE WHEN weekend = 'weekend' AND status = 'out' THEN rate_weekend * hours
              WHEN day_part = 'Tối' AND status = 'out' THEN rate_evening * hours
              WHEN day_part = 'Sáng' AND status = 'out' THEN rate_day * hours
              WHEN phanloai = 0 THEN rate_assistant * hours
              ELSE 0 END AS pay
  FROM joined),
central AS (SELECT fullname AS name FROM staff WHERE dept IS NULL),
in_hours AS (
  SELECT id_gg, ho_va_ten, lop_cn, salary_prorated, sum(hours) AS h
  FROM matched WHERE status = 'in'
  GROUP BY id_gg, ho_va_ten, lop_cn, salary_prorated),
allocation AS (
  SELECT 'hours' AS part, id_gg, ho_va_ten, lop_cn,
         round_even(salary_prorated * (h / nullif(sum(h) OVER (PARTITION BY ho_va_ten), 0)) * 100, 0) / 100 AS allocated
  FROM in_hours
  WHERE ho_va_ten NOT IN (SELECT name FROM central)
  UNION ALL
  SELECT 'shared', p.id_gg, p.ho_va_ten, s.lop_cn, round_even(s.share * p.salary_prorated * 100, 0) / 100
  FROM prorated p, (VALUES (1, 0.26), (2, 0.26), (3, 0.18), (5, 0.30)) s(lop_cn, share)
  WHERE p.ho_va_ten IN (SELECT name FROM central)),
lesson_period AS (
  SELECT *, coalesce(price, 0) AS price0 FROM les
  WHERE date_created >= CAST(DATE '$start' AS TIMESTAMP) AND date_created <= CAST(DATE '$end' AS TIMESTAMP)
    AND gv_id IS NOT NULL),
rev_branch AS (
  SELECT c.lop_cn, sum(l.price0) AS revenue
  FROM lesson_period l JOIN classes c ON c.lop_id = l.lop_id
  WHERE c.lop_cn IS NOT NULL GROUP BY c.lop_cn),
rev_person AS (
  SELECT s.id AS staff_id, s.fullname, sum(l.price0) AS revenue
  FROM lesson_period l JOIN staff s ON s.id = l.gv_id GROUP BY s.id, s.fullname),
overtime_branch AS (
  SELECT lop_cn, sum(pay) AS overtime_pay FROM matched WHERE status = 'out' GROUP BY lop_cn),
overtime_person AS (
  SELECT id_gg, ho_va_ten, working_status, salary_prorated, sum(hours) AS hours, sum(pay) AS overtime_pay
  FROM matched WHERE status = 'out' GROUP BY id_gg, ho_va_ten, working_status, salary_prorated),
person_branch_cost AS (
  SELECT a.part, coalesce(o.id_gg, a.id_gg) AS id_gg, coalesce(o.ho_va_ten, a.ho_va_ten) AS ho_va_ten,
         coalesce(o.lop_cn, a.lop_cn) AS lop_cn, coalesce(o.overtime, 0) AS overtime,
         coalesce(a.allocated, 0) AS allocated, coalesce(o.overtime, 0) + coalesce(a.allocated, 0) AS cost
  FROM (SELECT id_gg, ho_va_ten, lop_cn, sum(pay) AS overtime FROM matched WHERE status = 'out'
        GROUP BY id_gg, ho_va_ten, lop_cn) o
  FULL OUTER JOIN allocation a ON o.id_gg = a.id_gg AND o.ho_va_ten = a.ho_va_ten AND o.lop_cn = a.lop_cn),
live_students AS (SELECT hv_id FROM students WHERE deleted_at IS NULL AND hv_id <> 737),
active_orders AS (
  SELECT c.ketoan_coso, count(*) AS total_students
  FROM con c JOIN live_students s ON s.hv_id = c.hv_id
  WHERE c.deleted_at IS NULL AND c.ketoan_active = 1 AND c.ketoan_coso IS NOT NULL
  GROUP BY c.ketoan_coso),
active_classes AS (
  SELECT lop_cn, count(*) AS total_classes FROM classes
  WHERE lop_status IN (2, 4) AND deleted_at IS NULL AND lop_cn IS NOT NULL GROUP BY lop_cn),
per_unit AS (
  SELECT r.lop_cn, r.revenue, o.total_students, k.total_classes,
         round_even(r.revenue / o.total_students, 0) AS revenue_per_student,
         round_even(r.revenue / k.total_classes, 0) AS revenue_per_class
  FROM rev_branch r JOIN active_orders o ON o.ketoan_coso = r.lop_cn
  JOIN active_classes k ON k.lop_cn = r.lop_cn),
closed AS (SELECT * FROM con WHERE deleted_at IS NULL AND ketoan_active = 5),
transfer_rows AS (
  SELECT * FROM sst WHERE status = 7
    AND created_at >= CAST(DATE '$start' AS TIMESTAMP) AND created_at <= CAST(DATE '$end' AS TIMESTAMP)),
fee_branch AS (
  SELECT c.ketoan_coso, sum(0.1 * coalesce(t.is_price, 0)) AS transfer_fee
  FROM transfer_rows t JOIN closed c ON c.ketoan_id = t.ketoan_id
  WHERE c.ketoan_coso IS NOT NULL GROUP BY c.ketoan_coso),
finished AS (
  SELECT c.ketoan_id, c.hv_id, c.ketoan_coso, c.date_end, c.remaining_time AS bought,
         coalesce((SELECT sum(l.giohoc) FROM les l WHERE l.ketoan_id = c.ketoan_id), 0) AS used,
         c.ketoan_tientrengio
  FROM closed c
  WHERE c.ketoan_coso IS NOT NULL AND c.remaining_time IS NOT NULL AND c.ketoan_tientrengio IS NOT NULL
    AND c.date_end IS NOT NULL
    AND c.date_end >= CAST(DATE '$start' AS TIMESTAMP) AND c.date_end <= CAST(DATE '$end' AS TIMESTAMP)),
completed AS (
  SELECT ketoan_id, hv_id, ketoan_coso, date_end, bought, used, bought - used AS "left",
         (bought - used) * ketoan_tientrengio AS value
  FROM finished WHERE bought - used > 0),
