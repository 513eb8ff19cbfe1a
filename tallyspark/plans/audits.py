"""Data-quality and workload reports over the raw exports and the pay sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.calendar import (day_part_of, month_start, shift_of, weekday,
                                           weekend_label)
from tallyspark.functions.numeric import sum_or_zero
from tallyspark.functions.text import normal_name
from tallyspark.operators.latest import latest_per_key
from tallyspark.plans.paysheet import parse_sheet_date, typed_pay_sheet
from tallyspark.sources.tables import Sources


def _lag_hours(later, earlier):
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3.6e9)


def late_entries_report(src: Sources, lag_days: int) -> DataFrame:
    """Rows recorded more than ``lag_days`` after their session or lesson, per source and month."""
    if lag_days <= 0:
        raise ValueError("lag_days must be positive")
    parts = []
    for name, df in (("attendance", src.attendance), ("lesson_details", src.lessons)):
        late = F.col("created_at") > F.timestamp_add("DAY", F.lit(lag_days), F.col("date_created"))
        parts.append(df.groupBy(month_start(F.col("date_created")).alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
            F.max(_lag_hours(F.col("created_at"), F.col("date_created"))).alias("max_lag_hours"))
            .select(F.lit(name).alias("source"), "month", "rows", "late_rows", "max_lag_hours"))
    return parts[0].unionByName(parts[1])


# Referencing column -> (target table, target column).
REFERENCES = (
    ("attendance", "giaovien", "staff", "id"),
    ("lesson_details", "gv_id", "staff", "id"),
    ("class_schedules", "teacher_id", "staff", "id"),
    ("pay_records", "id_gg", "staff", "id"),
    ("rosters", "id_gg", "staff", "id"),
    ("attendance", "lop_id", "classes", "lop_id"),
    ("lesson_details", "lop_id", "classes", "lop_id"),
    ("class_schedules", "lop_id", "classes", "lop_id"),
    ("student_statuses", "lop_id", "classes", "lop_id"),
    ("contracts", "hv_id", "students", "hv_id"),
    ("lesson_details", "ketoan_id", "contracts", "ketoan_id"),
    ("student_statuses", "ketoan_id", "contracts", "ketoan_id"),
)


def orphan_reference_report(src: Sources) -> DataFrame:
    """Per referencing column: rows, null rows, rows and distinct values matching nothing.

    Each column is first reduced to (value, row count), map-side, so the
    lookup against the target sees one row per distinct value.
    """
    out = None
    for table, column, target, target_col in REFERENCES:
        counts = src.raw(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        keys = src.raw(target).select(F.col(target_col).alias("value")).where(F.col("value").isNotNull()) \
            .distinct().withColumn("_hit", F.lit(True))
        looked = counts.join(keys, "value", "left")
        orphan = F.col("value").isNotNull() & F.col("_hit").isNull()
        one = looked.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_values"))
        one = one.select(F.lit(f"{table}.{column}").alias("reference"), "rows", "null_rows",
                         "orphan_rows", "orphan_values")
        out = one if out is None else out.unionByName(one)
    return out


def pay_sheet_consistency(src: Sources) -> DataFrame:
    """Pay rows whose total salary differs from the sum of its parts."""
    typed = typed_pay_sheet(src.pay_records, strip_dots_everywhere=False)[0]
    zero = F.lit(0.0)
    parts = F.coalesce("luong_hop_dong", zero) + F.coalesce("tham_nien", zero) + \
        F.coalesce("chuc_danh", zero)
    rows = typed.select("stt", "ma_giao_vien", "id_gg", "date_affected", "tong_luong",
                        parts.alias("parts"),
                        (F.coalesce("tong_luong", zero) - parts).alias("difference"))
    return rows.where(F.col("difference") != 0)


# Versioned database exports and the column that identifies a row's entity.
DUPLICATE_SOURCES = (("attendance", "id"), ("lesson_details", "id"), ("contracts", "ketoan_id"),
                     ("student_statuses", "id"))


def source_duplicates_report(src: Sources) -> DataFrame:
    """Rows sent more than once and ids with more than one version, per fact export."""
    out = None
    for table, id_col in DUPLICATE_SOURCES:
        raw = src.raw(table)
        distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = distinct.groupBy(id_col).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
        one = per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"),
            F.count(F.col(id_col)).alias("ids"),
            F.count(F.when(F.col(id_col).isNotNull() & (F.col("versions") >= 2), 1)).alias("versioned_ids"))
        one = one.select(F.lit(table).alias("source"), "rows", "distinct_rows",
                         (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "ids",
                         "versioned_ids")
        out = one if out is None else out.unionByName(one)
    return out


def name_mismatch_report(src: Sources) -> DataFrame:
    """Staff whose name differs between the staff table, the pay sheet and the roster."""
    pay = src.pay_records.where(F.col("id_gg").isNotNull())
    pay_latest = latest_per_key(pay, ["id_gg"], [
        parse_sheet_date(F.col("date_affected")).desc_nulls_last(),
        F.col("stt").try_cast("int").desc_nulls_last(), F.col("ho_va_ten")]) \
        .select(F.col("id_gg").alias("staff_id"), F.col("ho_va_ten").alias("pay_name"))
    roster = src.rosters.where(F.col("id_gg").isNotNull())
    roster_latest = latest_per_key(roster, ["id_gg"], [
        parse_sheet_date(F.col("date_affected")).desc_nulls_last(), F.col("ho_va_ten")]) \
        .select(F.col("id_gg").alias("staff_id"), F.col("ho_va_ten").alias("roster_name"))
    staff = src.staff.select(F.col("id").alias("staff_id"), F.col("fullname").alias("staff_name"))
    joined = staff.join(pay_latest, "staff_id", "left").join(roster_latest, "staff_id", "left") \
        .where(F.col("pay_name").isNotNull() | F.col("roster_name").isNotNull())
    names = [F.col("staff_name"), F.col("pay_name"), F.col("roster_name")]
    normals = [normal_name(c) for c in names]

    def all_equal(cols):
        present = F.filter(F.array(*cols), lambda x: x.isNotNull())
        return F.size(F.array_distinct(present)) <= 1

    return joined.select("staff_id", "staff_name", "pay_name", "roster_name",
                         all_equal(names).alias("exact_match"),
                         all_equal(normals).alias("normal_match")) \
        .where(~F.col("exact_match"))


def attendance_shift_profile(src: Sources) -> DataFrame:
    """Sessions, hours and late entries per branch, weekday and shift over all history."""
    ts = F.col("created_at")
    rows = src.attendance.select(
        "lop_id", "sogio", weekday(ts).alias("weekday"), shift_of(ts).alias("shift"),
        (F.to_date(ts) > F.to_date("date_created")).alias("_late"))
    per_class = rows.groupBy("lop_id", "weekday", "shift").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("sogio").alias("hours"),
        F.count(F.when(F.col("_late"), 1)).alias("late_entries"))
    joined = per_class.join(src.classes.select("lop_id", "lop_cn"), "lop_id", "left")
    return joined.groupBy("lop_cn", "weekday", "shift").agg(
        F.sum("sessions").alias("sessions"), sum_or_zero(F.col("hours")).alias("hours"),
        F.sum("late_entries").alias("late_entries"))


def teacher_monthly_hours(src: Sources) -> DataFrame:
    """Sessions and hours per teacher and month, by day part and weekend."""
    ts = F.col("created_at")
    rows = src.attendance.select(
        "giaovien", "sogio", month_start(F.col("date_created")).alias("month"),
        day_part_of(ts).alias("day_part"), weekend_label(weekday(ts)).alias("weekend"))
    per = rows.groupBy("giaovien", "month", "day_part", "weekend").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("sogio").alias("hours"))
    staff = src.staff.select(F.col("id").alias("giaovien"))
    return per.join(staff, "giaovien", "left_semi").select(
        F.col("giaovien").alias("staff_id"), "month", "day_part", "weekend", "sessions",
        F.coalesce("hours", F.lit(0.0)).alias("hours"))
