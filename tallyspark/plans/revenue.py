"""Recognised revenue: attended lessons, tuition transfers, finished contracts.

Lesson rows are the largest fact table, and one class (with its teachers) may
hold a large share of them.  Every report here therefore aggregates lesson rows
on the fact side first (map-side partial aggregation collapses a hot class to
one row per task) and only then joins the small class, staff and contract
tables, so no join ever receives a skewed key with raw rows behind it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.calendar import during, midnight, month_start
from tallyspark.functions.numeric import exact, exact_sum, round_half_even, sum_or_zero, thousands_text
from tallyspark.operators.grouping import densified, group_strict, with_grand_total
from tallyspark.operators.reshape import pivot_listed
from tallyspark.params import (CONTRACT_ACTIVE, CONTRACT_CLOSED, KNOWN_BRANCHES, MONTHLY_REVENUE_SINCE,
                               RUNNING_CLASS_STATUSES, STUDENT_STATUS_TRANSFER, TEST_STUDENT_ID,
                               TRANSFER_FEE_RATE, Period)
from tallyspark.plans.periods import PK, Periods
from tallyspark.sources.tables import Sources

MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")


# ---------------------------------------------------------------- attendance revenue

def taught(src: Sources, periods: Period | Periods) -> DataFrame:
    """pk, lop_id, gv_id, day and exact revenue of the lessons with a teacher (price null counts 0).

    One row per lesson, or per class, teacher and day where the sources have a
    stored day summary; every report sums them by what it needs.
    """
    periods = Periods.of(periods)
    if src.lesson_days is not None:
        midnight_of_day = F.col("day").cast("timestamp_ntz")
        # Of an end day that counts at midnight only, the summary knows the part taught at midnight.
        last_days = [] if periods.covering.whole_days else [p.end for p in periods.items]
        revenue = F.when(F.col("day").isin(last_days), F.col("midnight_revenue")).otherwise(F.col("revenue"))
        rows = src.lesson_days.where(F.col("day").between(periods.covering.start, periods.covering.end)) \
            .select(periods.key(midnight_of_day).alias(PK), "lop_id", "gv_id", "day", revenue.alias("revenue")) \
            .where(~F.col("day").isin(last_days) | (F.col("revenue") != 0))
    else:
        ts = F.col("date_created")
        rows = src.during("lesson_details", periods.covering).select(
            periods.key(ts).alias(PK), "lop_id", "gv_id", F.to_date(ts).alias("day"),
            F.coalesce(exact(F.col("price")), F.lit(0)).alias("revenue"))
    return rows.where(F.col("gv_id").isNotNull() & F.col(PK).isNotNull())


def _class_branches(src: Sources) -> DataFrame:
    return src.classes.where(F.col("lop_cn").isNotNull()).select("lop_id", "lop_cn")


def revenue_branch(src: Sources, period: Period, whole_days: bool = False) -> DataFrame:
    """Revenue of the period per branch of the class."""
    return revenue_branch_by_period(src, Periods.of(replace(period, whole_days=period.whole_days or whole_days))).drop(PK)


def revenue_branch_by_period(src: Sources, periods: Periods) -> DataFrame:
    """Revenue per period key ``pk`` and branch (see ``plans.periods``).

    Lesson rows are summed per class on the fact side first, so a class holding
    a large share of all rows reaches the class join as one row per task.
    """
    per_class = taught(src, periods).groupBy(PK, "lop_id").agg(F.sum("revenue").alias("revenue"))
    joined = per_class.join(_class_branches(src), "lop_id")
    return joined.groupBy(PK, "lop_cn").agg(exact_sum("revenue").alias("revenue"))


def revenue_person(src: Sources, period: Period) -> DataFrame:
    """Revenue of the period per teacher known to the staff table."""
    per_teacher = taught(src, period).groupBy("gv_id").agg(F.sum("revenue").alias("revenue"))
    staff = src.staff.select(F.col("id").alias("gv_id"), "fullname")
    return group_strict(per_teacher.join(staff, "gv_id").withColumnRenamed("gv_id", "staff_id"),
                        ["staff_id", "fullname"], exact_sum("revenue").alias("revenue"))


def revenue_person_branch(src: Sources, period: Period) -> DataFrame:
    per = taught(src, period).groupBy("gv_id", "lop_id").agg(F.sum("revenue").alias("revenue"))
    staff = src.staff.select(F.col("id").alias("gv_id"), "fullname")
    joined = per.join(staff, "gv_id").join(_class_branches(src), "lop_id") \
        .withColumnRenamed("gv_id", "staff_id")
    return group_strict(joined, ["staff_id", "fullname", "lop_cn"], exact_sum("revenue").alias("revenue"))


def _per_class_and_day(src: Sources, period: Period) -> DataFrame:
    return taught(src, period).groupBy("day", "lop_id").agg(F.sum("revenue").alias("revenue"))


def revenue_daily(src: Sources, period: Period, branch: int) -> DataFrame:
    """Revenue of one branch per calendar day of the lesson."""
    branch_classes = _class_branches(src).where(F.col("lop_cn") == F.lit(branch)).select("lop_id")
    per = _per_class_and_day(src, period)
    return per.join(branch_classes, "lop_id", "left_semi").groupBy("day") \
        .agg(exact_sum("revenue").alias("revenue"))


def revenue_daily_by_branch(src: Sources, period: Period, branches=KNOWN_BRANCHES) -> DataFrame:
    """Daily revenue of the period, one column per known branch and ``branch_other``, for stacked charts."""
    rows = _per_class_and_day(src, period).join(_class_branches(src), "lop_id") \
        .groupBy("day", "lop_cn").agg(exact_sum("revenue").alias("revenue"))
    return pivot_listed(rows, "day", "lop_cn", branches, "revenue", "branch_")


def revenue_monthly(src: Sources, branch: int, since: dt.date = MONTHLY_REVENUE_SINCE) -> DataFrame:
    """Revenue of one branch per month name since ``since``, dense over twelve months.

    By the centre's established monthly convention: lesson rows equal in contract,
    class, teacher, time and price count once; years share a month row; only
    rows of known teachers and of classes with a branch count.
    """
    branch_classes = _class_branches(src).where(F.col("lop_cn") == F.lit(branch)).select("lop_id")
    known = src.staff.select(F.col("id").alias("gv_id"))
    rows = src.lessons.where(F.col("date_created") >= midnight(since)) \
        .where(F.col("gv_id").isNotNull() & F.col("price").isNotNull())
    groups = rows.select("ketoan_id", "lop_id", "gv_id", "date_created", "price").distinct()
    # Summed per class and teacher before both lookups, so a class with many lessons meets them as a few rows.
    per = groups.groupBy("lop_id", "gv_id", F.month("date_created").alias("month")) \
        .agg(F.sum(exact(F.col("price"))).alias("revenue"))
    monthly = per.join(branch_classes, "lop_id", "left_semi").join(known, "gv_id", "left_semi") \
        .groupBy(F.lit(branch).cast("int").alias("lop_cn"), "month").agg(exact_sum("revenue").alias("revenue"))
    names = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.col("month"))
    return densified(monthly, "lop_cn", "month", F.sequence(F.lit(1), F.lit(12)), "revenue") \
        .select("lop_cn", "month", names.alias("month_name"), "revenue")


def revenue_monthly_by_year(src: Sources, period: Period) -> DataFrame:
    """Revenue per branch and calendar month of the period, whole end day, dense."""
    per = taught(src, replace(period, whole_days=True)).groupBy("lop_id", F.trunc("day", "month").alias("month")) \
        .agg(F.sum("revenue").alias("revenue"))
    by_branch = per.join(_class_branches(src), "lop_id").groupBy("lop_cn", "month") \
        .agg(exact_sum("revenue").alias("revenue"))
    months = F.sequence(F.lit(period.start.replace(day=1)), F.lit(period.end.replace(day=1)),
                        F.expr("INTERVAL 1 MONTH"))
    return densified(by_branch, "lop_cn", "month", months, "revenue")


def class_revenue_period(src: Sources, period: Period) -> DataFrame:
    """Revenue and lesson volume per class of the period, whole end day included."""
    rows = src.during("lesson_details", replace(period, whole_days=True))
    per = rows.groupBy("lop_id").agg(
        F.count(F.lit(1)).alias("lesson_rows"), F.sum("giohoc").alias("hours"),
        sum_or_zero(F.col("price")).alias("revenue"),
        F.count_distinct("ketoan_id").alias("contracts"), F.count_distinct("gv_id").alias("teachers"))
    return per.join(src.classes.select("lop_id", "lop_cn"), "lop_id", "left").select(
        "lop_id", "lop_cn", "lesson_rows", "hours", "revenue", "contracts", "teachers")


def teacher_revenue_monthly(src: Sources) -> DataFrame:
    rows = src.lessons.where(F.col("gv_id").isNotNull())
    return rows.groupBy("gv_id", month_start(F.col("date_created")).alias("month")).agg(
        F.count(F.lit(1)).alias("lesson_rows"), F.sum("giohoc").alias("hours"),
        sum_or_zero(F.col("price")).alias("revenue"),
        F.count_distinct("ketoan_id").alias("contracts"))


def approx_students_taught_month(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct students per branch and month (HyperLogLog++ sketches)."""
    per = src.lessons.select("lop_id", "ketoan_id", month_start(F.col("date_created")).alias("month")) \
        .distinct()
    students = src.contracts.select("ketoan_id", "hv_id")
    joined = per.join(_class_branches(src), "lop_id").join(students, "ketoan_id")
    return joined.groupBy("lop_cn", "month").agg(
        F.approx_count_distinct("hv_id", rsd).alias("students"))


# ---------------------------------------------------------------- students and classes

def _real_students(src: Sources) -> DataFrame:
    return src.students.where(F.col("deleted_at").isNull() & (F.col("hv_id") != F.lit(TEST_STUDENT_ID))) \
        .select("hv_id")


def active_contracts(src: Sources) -> DataFrame:
    """Current, undeleted, active contracts of real, undeleted students."""
    live = src.contracts.where(F.col("deleted_at").isNull() &
                               (F.col("ketoan_active") == F.lit(CONTRACT_ACTIVE)))
    return live.join(_real_students(src), "hv_id", "left_semi")


def active_orders_branch(src: Sources) -> DataFrame:
    """Active contracts per branch (a student with two contracts counts twice)."""
    return group_strict(active_contracts(src), ["ketoan_coso"], F.count(F.lit(1)).alias("total_students"))


def active_students_distinct_branch(src: Sources) -> DataFrame:
    pairs = active_contracts(src).where(F.col("ketoan_coso").isNotNull()) \
        .select("ketoan_coso", "hv_id").distinct()
    return pairs.groupBy("ketoan_coso").agg(F.count(F.lit(1)).alias("total_students"))


def approx_active_students_branch(src: Sources, rsd: float = 0.01) -> DataFrame:
    return group_strict(active_contracts(src), ["ketoan_coso"],
                        F.approx_count_distinct("hv_id", rsd).alias("total_students"))


def active_classes_branch(src: Sources) -> DataFrame:
    running = src.classes.where(F.col("lop_status").isin(*RUNNING_CLASS_STATUSES) &
                                F.col("deleted_at").isNull())
    return group_strict(running, ["lop_cn"], F.count(F.lit(1)).alias("total_classes"))


def revenue_per_unit(src: Sources, period: Period) -> DataFrame:
    """Revenue per active student and per running class, branches present in all three."""
    rev = revenue_branch(src, period)
    students = active_orders_branch(src).withColumnRenamed("ketoan_coso", "lop_cn")
    classes = active_classes_branch(src)
    joined = rev.join(students, "lop_cn").join(classes, "lop_cn")
    return joined.select(
        "lop_cn", "revenue", "total_students", "total_classes",
        round_half_even(F.try_divide(F.col("revenue"), F.col("total_students"))).alias("revenue_per_student"),
        round_half_even(F.try_divide(F.col("revenue"), F.col("total_classes"))).alias("revenue_per_class"))


# ---------------------------------------------------------------- transfers and finished contracts

def _closed_contracts(src: Sources) -> DataFrame:
    return src.contracts.where(F.col("deleted_at").isNull() &
                               (F.col("ketoan_active") == F.lit(CONTRACT_CLOSED)))


def transfers(src: Sources, period: Period | None) -> DataFrame:
    """Status rows recording a transfer of remaining tuition (one row per status id)."""
    wanted = F.col("status") == F.lit(STUDENT_STATUS_TRANSFER)
    if period is not None:
        wanted = wanted & during(F.col("created_at"), period)
    # Rows with one id are copies, so the filter can come first and reach the scan.
    return src.with_rows("student_statuses", wanted).statuses


def transfer_fee_branch(src: Sources, period: Period) -> DataFrame:
    """Ten percent of transferred tuition per branch of the closed contract."""
    per_contract = transfers(src, period).groupBy("ketoan_id").agg(
        F.sum(F.lit(TRANSFER_FEE_RATE) * F.coalesce(F.col("is_price"), F.lit(0.0))).alias("fee"))
    joined = per_contract.join(_closed_contracts(src).select("ketoan_id", "ketoan_coso"), "ketoan_id")
    return group_strict(joined, ["ketoan_coso"], F.sum("fee").alias("transfer_fee"))


def transfer_fee_detail(src: Sources, period: Period) -> DataFrame:
    rows = transfers(src, period)
    contracts = _closed_contracts(src).select("ketoan_id", "hv_id", "ketoan_coso")
    students = src.students.where(F.col("deleted_at").isNull() & (F.col("hv_id") != F.lit(TEST_STUDENT_ID))) \
        .select("hv_id", "hv_fullname")
    joined = rows.join(contracts, "ketoan_id", "left").join(students, "hv_id", "left")
    fee = F.lit(TRANSFER_FEE_RATE) * F.col("is_price")
    return joined.select("id", "created_at", "hv_fullname", "ketoan_coso", "note", "is_price",
                         fee.alias("fee"), (F.col("is_price") - fee).alias("after_fee"))


def student_transfer_monthly(src: Sources) -> DataFrame:
    per = transfers(src, None).groupBy("ketoan_id", month_start(F.col("created_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("is_price").alias("transferred"))
    joined = per.join(src.contracts.select("ketoan_id", "ketoan_coso"), "ketoan_id")
    out = joined.groupBy("ketoan_coso", "month").agg(
        F.sum("transfers").alias("transfers"), sum_or_zero(F.col("transferred")).alias("transferred"))
    return out.withColumn("fee", F.lit(TRANSFER_FEE_RATE) * F.col("transferred"))


def _used_hours(src: Sources, before=None) -> DataFrame:
    """Hours of current lesson rows per contract."""
    rows = src.lessons
    if before is not None:
        rows = rows.where(F.col("date_created") < before)
    return rows.groupBy("ketoan_id").agg(F.sum("giohoc").alias("used"))


def completed_revenue_contract(src: Sources, period: Period) -> DataFrame:
    """Contracts finished in the period with unused bought hours, and their value."""
    closed = _closed_contracts(src).where(
        F.col("ketoan_coso").isNotNull() & F.col("remaining_time").isNotNull() &
        F.col("ketoan_tientrengio").isNotNull() & F.col("date_end").isNotNull() &
        during(F.col("date_end"), period))
    used = _used_hours(src)
    joined = closed.join(used, "ketoan_id", "left") \
        .withColumn("used", F.coalesce(F.col("used"), F.lit(0.0))) \
        .withColumn("left", F.col("remaining_time") - F.col("used"))
    return joined.where(F.col("left") > 0).select(
        "ketoan_id", "hv_id", "ketoan_coso", "date_end", F.col("remaining_time").alias("bought"),
        "used", "left", (F.col("left") * F.col("ketoan_tientrengio")).alias("value"))


def completed_revenue_branch(src: Sources, period: Period) -> DataFrame:
    return completed_revenue_contract(src, period).groupBy("ketoan_coso") \
        .agg(F.sum("value").alias("completed_revenue"))


def contract_hours_balance(src: Sources, as_of: dt.date) -> DataFrame:
    """Hours bought, used up to ``as_of`` (whole day) and left, per current contract."""
    live = src.contracts.where(F.col("deleted_at").isNull())
    used = _used_hours(src, before=midnight(as_of + dt.timedelta(days=1)))
    joined = live.join(used, "ketoan_id", "left").withColumn("used", F.coalesce("used", F.lit(0.0)))
    left = F.col("remaining_time") - F.col("used")
    return joined.select("ketoan_id", "ketoan_coso", "ketoan_active",
                         F.col("remaining_time").alias("bought"), "used", left.alias("left"),
                         (left * F.col("ketoan_tientrengio")).alias("left_value"))


def deferred_revenue_branch(src: Sources, as_of: dt.date) -> DataFrame:
    rows = contract_hours_balance(src, as_of).where(
        (F.col("ketoan_active") == F.lit(CONTRACT_ACTIVE)) & (F.col("left") > 0))
    return group_strict(rows, ["ketoan_coso"], F.count(F.lit(1)).alias("open_contracts"),
                        F.sum("left").alias("left_hours"), F.sum("left_value").alias("deferred_value"))


# ---------------------------------------------------------------- summary

SUMMARY_SUMS = ("attendance_revenue", "total_students", "total_classes", "revenue_per_student",
                "revenue_per_class", "transfer_fee", "completed_revenue", "total_revenue")


def revenue_summary(src: Sources, period: Period) -> DataFrame:
    """All revenue kinds per branch, their total, and a grand-total row.

    Branches without finished-contract revenue in the period drop out (the
    parts are joined inner, as the dashboard does); a missing transfer fee is 0.
    The grand total sums every numeric column, per-unit figures included.
    """
    unit = revenue_per_unit(src, period)
    fee = transfer_fee_branch(src, period).withColumnRenamed("ketoan_coso", "lop_cn")
    done = completed_revenue_branch(src, period).withColumnRenamed("ketoan_coso", "lop_cn")
    rows = unit.join(fee, "lop_cn", "left").join(done, "lop_cn").select(
        F.col("lop_cn").cast("string").alias("branch"),
        F.col("revenue").alias("attendance_revenue"), "total_students", "total_classes",
        "revenue_per_student", "revenue_per_class",
        F.coalesce("transfer_fee", F.lit(0.0)).alias("transfer_fee"), "completed_revenue")
    rows = rows.withColumn("total_revenue", F.col("attendance_revenue") + F.col("transfer_fee") +
                           F.col("completed_revenue"))
    return with_grand_total(rows, "branch", SUMMARY_SUMS)


def revenue_summary_display(src: Sources, period: Period, branch: int) -> DataFrame:
    rows = revenue_summary(src, period).where(F.col("branch") == F.lit(str(branch)))
    return rows.select("branch", *[thousands_text(F.col(c)).alias(c) for c in
                                   ("attendance_revenue", "transfer_fee", "completed_revenue",
                                    "total_revenue")])
