"""What changes after a period was reported: late lessons, corrected check-ins, tuition paid in advance.

Facts are summed per class, contract or teacher before they meet another
table, so a class with a large share of all lessons reaches a join as a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import midnight, month_start
from tallyspark.functions.numeric import sum_or_zero
from tallyspark.params import CONTRACT_CLOSED, Period
from tallyspark.plans.payroll import Payroll
from tallyspark.sources.tables import Sources


def revenue_restatement_month(src: Sources, known_on: dt.date) -> DataFrame:
    """Revenue per branch and month as known before ``known_on`` against today's, for lessons before that day.

    ``late_revenue`` comes from lessons recorded since; ``corrected_revenue``
    is the rest of the difference.
    """
    known = midnight(known_on)
    version = F.struct("lop_id", "gv_id", "date_created", F.coalesce("price", F.lit(0.0)).alias("price"))
    lessons = src.raw("lesson_details").groupBy("id").agg(
        F.max_by(version, "updated_at").alias("now"),
        F.max_by(version, F.when(F.col("updated_at") < known, F.col("updated_at"))).alias("then"))

    def part(row: str, then: Column, now: Column, late: Column) -> Column:
        return F.struct(F.col(f"{row}.lop_id").alias("lop_id"), F.col(f"{row}.gv_id").alias("gv_id"),
                        F.col(f"{row}.date_created").alias("date_created"),
                        then.alias("revenue_then"), now.alias("revenue_now"), late.alias("late_revenue"))

    zero, price = F.lit(0.0), F.col("now.price")
    parts = lessons.select(F.inline(F.array(
        part("then", F.col("then.price"), zero, zero),
        part("now", zero, price, F.when(F.col("then").isNull(), price).otherwise(zero)))))
    sums = [F.sum(c).alias(c) for c in ("revenue_then", "revenue_now", "late_revenue")]
    per_class = parts.where(F.col("gv_id").isNotNull() & (F.col("date_created") < known)) \
        .groupBy("lop_id", month_start(F.col("date_created")).alias("month")).agg(*sums)
    branches = src.classes.where(F.col("lop_cn").isNotNull()).select("lop_id", "lop_cn")
    return per_class.join(branches, "lop_id").groupBy("lop_cn", "month").agg(*sums).withColumn(
        "corrected_revenue", F.col("revenue_now") - F.col("revenue_then") - F.col("late_revenue"))


def checkin_lesson_reconciliation(src: Sources) -> DataFrame:
    """Teacher check-ins against student lessons per class and day, with a finding for each.

    Both facts are counted per teacher first; a teacher with both on a day
    makes the day 'matched'.  Rows without class or day form groups of their own.
    """
    day, none = F.to_date("date_created").alias("day"), F.lit(0)
    checkins = src.attendance.select("lop_id", day, F.col("giaovien").alias("teacher"), F.lit(1).alias("checkins"),
                                     F.col("sogio").alias("checkin_hours"), none.alias("lesson_rows"), F.lit(0.0).alias("revenue"))
    lessons = src.lessons.select("lop_id", day, F.col("gv_id").alias("teacher"), none.alias("checkins"),
                                 F.lit(0.0).alias("checkin_hours"), F.lit(1).alias("lesson_rows"), F.col("price").alias("revenue"))
    sums = [F.sum("checkins").alias("checkins"), sum_or_zero(F.col("checkin_hours")).alias("checkin_hours"),
            F.sum("lesson_rows").alias("lesson_rows"), sum_or_zero(F.col("revenue")).alias("revenue")]
    per_teacher = checkins.unionByName(lessons).groupBy("lop_id", "day", "teacher").agg(*sums)
    both = F.col("teacher").isNotNull() & (F.col("checkins") > 0) & (F.col("lesson_rows") > 0)
    days = per_teacher.withColumn("both", both).groupBy("lop_id", "day").agg(*sums, F.max("both").alias("both"))
    finding = (F.when(F.col("lesson_rows") == 0, "no_lesson").when(F.col("checkins") == 0, "no_checkin")
               .when(F.col("both"), "matched").otherwise("other_teacher"))
    return days.join(src.classes.select("lop_id", "lop_cn"), "lop_id", "left").select(
        "lop_id", "day", "lop_cn", "checkins", "checkin_hours", "lesson_rows", "revenue", finding.alias("finding"))


def deferred_revenue_rollforward(src: Sources) -> DataFrame:
    """Tuition paid in advance per branch and month: opening, sold, earned, released, closing.

    ``released`` is the value of hours left when a contract closes, so a closed
    contract adds up to nothing.  Months between a branch's first and last are
    all present.
    """
    live = src.contracts.where(F.col("deleted_at").isNull() & F.col("ketoan_coso").isNotNull() &
                               F.col("remaining_time").isNotNull() & F.col("ketoan_tientrengio").isNotNull())
    taught = src.lessons.groupBy("ketoan_id", month_start(F.col("date_created")).alias("month")) \
        .agg(sum_or_zero(F.col("giohoc")).alias("hours"))
    rate, zero = F.col("ketoan_tientrengio"), F.lit(0.0)

    def moves(rows: DataFrame, month: Column, sold: Column = zero, earned: Column = zero, released: Column = zero) -> DataFrame:
        return rows.select("ketoan_coso", month.alias("month"), sold.alias("sold"), earned.alias("earned"),
                           released.alias("released"))

    used = taught.groupBy("ketoan_id").agg(F.sum("hours").alias("used"))
    left = F.col("remaining_time") - F.coalesce("used", zero)
    closed = live.where(F.col("ketoan_active") == F.lit(CONTRACT_CLOSED)).join(used, "ketoan_id", "left").where(left > 0)
    rows = moves(live, month_start(F.col("created_at")), sold=F.col("remaining_time") * rate) \
        .unionByName(moves(live.join(taught, "ketoan_id"), F.col("month"), earned=F.col("hours") * rate)) \
        .unionByName(moves(closed, month_start(F.col("date_end")), released=left * rate))
    kinds = ("sold", "earned", "released")
    monthly = rows.where(F.col("month").isNotNull()).groupBy("ketoan_coso", "month").agg(*[F.sum(c).alias(c) for c in kinds])
    calendar = monthly.groupBy("ketoan_coso").agg(F.min("month").alias("first"), F.max("month").alias("last")) \
        .select("ketoan_coso", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = calendar.join(monthly, ["ketoan_coso", "month"], "left").na.fill(0.0, kinds)
    change = F.col("sold") - F.col("earned") - F.col("released")
    so_far = Window.partitionBy("ketoan_coso").orderBy("month")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    return dense.select("ketoan_coso", "month", F.coalesce(F.sum(change).over(before), zero).alias("opening"), *kinds,
                        F.sum(change).over(so_far).alias("closing"))


def overtime_back_pay(src: Sources, period: Period, paid_on: dt.date) -> DataFrame:
    """Out-of-hours pay of a period as known when it was paid against what is due now, per teacher."""
    known = src.with_rows("attendance", F.col("updated_at") < midnight(paid_on))
    zero = F.lit(0.0)
    paid = Payroll(known, period).overtime_pay_person().select(
        "id_gg", "ho_va_ten", F.col("hours").alias("paid_hours"), zero.alias("due_hours"), F.col("overtime_pay").alias("paid"), zero.alias("due"))
    due = Payroll(src, period).overtime_pay_person().select(
        "id_gg", "ho_va_ten", zero.alias("paid_hours"), F.col("hours").alias("due_hours"), zero.alias("paid"), F.col("overtime_pay").alias("due"))
    return paid.unionByName(due).groupBy("id_gg").agg(
        F.max("ho_va_ten").alias("ho_va_ten"), *[F.sum(c).alias(c) for c in ("paid_hours", "due_hours", "paid", "due")]) \
        .withColumn("back_pay", F.col("due") - F.col("paid"))
