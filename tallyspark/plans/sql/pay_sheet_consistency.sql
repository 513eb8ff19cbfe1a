np_text AS (
  SELECT nullif(stt, '') AS stt, nullif(ma_giao_vien, '') AS ma_giao_vien, nullif(ho_va_ten, '') AS ho_va_ten, id_gg,
    nullif(che_do, '') AS che_do, nullif(bac_giao_vien, '') AS bac_giao_vien, nullif(date_affected, '') AS date_affected,
    regexp_replace(nullif(luong_hop_dong, ''), '\.', '', 'g') AS luong_hop_dong,
    regexp_replace(nullif(tham_nien, ''), '\.', '', 'g') AS tham_nien,
    regexp_replace(nullif(chuc_danh, ''), '\.', '', 'g') AS chuc_danh,
    regexp_replace(nullif(tong_luong, ''), '\.', '', 'g') AS tong_luong,
    ngay, toi, cuoi_tuan, tro_giang,
    regexp_replace(nullif(bhxh, ''), '\.', '', 'g') AS bhxh,
    nullif(tong_ngay_nghi_phep, '') AS tong_ngay_nghi_phep,
    nullif(tong_ngay_cong_thuc_te, '') AS tong_ngay_cong_thuc_te
  FROM pay_records WHERE ma_giao_vien IS NOT NULL AND ma_giao_vien <> ''),
np_cast AS (
  SELECT *, TRY_CAST(stt AS INTEGER) AS c_stt, TRY_CAST(try_strptime(date_affected, '%Y-%m-%d') AS DATE) AS c_date,
    TRY_CAST(luong_hop_dong AS DOUBLE) AS c_luong, TRY_CAST(tham_nien AS DOUBLE) AS c_tham,
    TRY_CAST(chuc_danh AS DOUBLE) AS c_chuc, TRY_CAST(tong_luong AS DOUBLE) AS c_tong,
    TRY_CAST(bhxh AS DOUBLE) AS c_bhxh, TRY_CAST(tong_ngay_nghi_phep AS DOUBLE) AS c_nghi,
    TRY_CAST(tong_ngay_cong_thuc_te AS DOUBLE) AS c_cong
  FROM np_text),
np_typed AS (
SELECT c_stt AS stt, ma_giao_vien, id_gg, c_date AS date_affected, c_tong AS tong_luong,
       coalesce(c_luong, 0) + coalesce(c_tham, 0) + coalesce(c_chuc, 0) AS parts
FROM np_cast
WHERE NOT ((stt IS NOT NULL AND c_stt IS NULL) OR (date_affected IS NOT NULL AND c_date IS NULL)
        OR (luong_hop_dong IS NOT NULL AND c_luong IS NULL) OR (tham_nien IS NOT NULL AND c_tham IS NULL)
        OR (chuc_danh IS NOT NULL AND c_chuc IS NULL) OR (tong_luong IS NOT NULL AND c_tong IS NULL)
        OR (bhxh IS NOT NULL AND c_bhxh IS NULL) OR (tong_ngay_nghi_phep IS NOT NULL AND c_nghi IS NULL)
        OR (tong_ngay_cong_thuc_te IS NOT NULL AND c_cong IS NULL)))
SELECT stt, ma_giao_vien, id_gg, date_affected, tong_luong, parts, coalesce(tong_luong, 0) - parts AS difference
FROM np_typed WHERE coalesce(tong_luong, 0) - parts <> 0
