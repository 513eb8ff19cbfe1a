"""The monthly payroll run: a pay slip per teacher, with back pay for what arrived after earlier runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from tallyspark.functions.calendar import midnight
from tallyspark.functions.numeric import exact, exact_sum
from tallyspark.operators.membership import possible_members
from tallyspark.params import Period
from tallyspark.plans.payroll import Payroll
from tallyspark.plans.periods import Periods
from tallyspark.sources.months import MonthlyTable
from tallyspark.sources.tables import Sources

AMOUNTS = ("fixed_salary", "overtime_pay", "back_pay", "total_pay")
SLIPS = StructType([StructField("month", DateType()), StructField("id_gg", LongType()), StructField("ho_va_ten", StringType()),
                    StructField("working_status", StringType()), *[StructField(c, DoubleType()) for c in AMOUNTS]])


def cutoff(month: Period, lag: int) -> dt.date:
    """The day at whose start a month's payroll is run: ``lag`` days after the next month's first."""
    return month.end + dt.timedelta(days=1 + lag)


def _due(src: Sources, months: list[Period], sign: int, name: str) -> DataFrame:
    """id_gg and, as ``name``, the out-of-hours pay of the months, to be added (1) or taken off (-1)."""
    pay = Payroll(src, Periods(months)).overtime_pay_person()
    return pay.select("id_gg", (exact(F.col("overtime_pay")) * sign).alias(name))


def _back_pay(src: Sources, earlier: list[Period], before: dt.date, now: dt.date) -> DataFrame:
    """What check-ins that arrived from ``before`` until ``now`` change in the pay of earlier months.

    Pay is a sum over check-ins, so those without a new version cancel out.
    Only the check-ins that have one are priced, as they stood at both dates.
    """
    checkins = src.raw("attendance").where(F.col("updated_at") < midnight(now))
    arrived = checkins.where(F.col("updated_at") >= midnight(before)).select("id").distinct()
    touched = src.with_table("attendance", possible_members(checkins, "id", arrived, "id").join(arrived, "id", "left_semi"))
    as_paid = touched.with_rows("attendance", F.col("updated_at") < midnight(before))
    return _due(touched, earlier, 1, "back_pay").unionByName(_due(as_paid, earlier, -1, "back_pay"))


def pay_slips(src: Sources, month: dt.date, first_month: dt.date, lag: int) -> DataFrame:
    """id_gg, ho_va_ten, working_status and AMOUNTS: one slip per staff id with a pay row in force at the month's end.

    ``overtime_pay`` is what the month's check-ins are worth as known at its
    cutoff.  ``back_pay`` is what became known since the run before about the
    months from ``first_month`` on; it is negative where hours were taken
    back.  All runs together pay exactly what is due at the last cutoff.
    """
    if first_month > month or lag < 0:
        raise ValueError("the first month must not be after the month, and the lag not negative")
    *earlier, this = [Period.month(p.start.year, p.start.month, whole_days=True)
                      for p in Period(first_month, month).months()]
    src = src.with_rows("pay_records", F.col("id_gg").isNotNull())
    now = cutoff(this, lag)
    parts = _due(src.with_rows("attendance", F.col("updated_at") < midnight(now)), [this], 1, "overtime_pay")
    if earlier:
        parts = parts.unionByName(_back_pay(src, earlier, cutoff(earlier[-1], lag), now), allowMissingColumns=True)
    else:
        parts = parts.withColumn("back_pay", F.lit(None).cast("decimal(18,6)"))
    sums = parts.groupBy("id_gg").agg(*[exact_sum(c).alias(c) for c in ("overtime_pay", "back_pay")])
    slips = Payroll(src, this).prorated.withColumnRenamed("salary_prorated", "fixed_salary").join(sums, "id_gg", "left") \
        .na.fill(0.0, ["overtime_pay", "back_pay"])
    return slips.withColumn("total_pay", F.col("fixed_salary") + F.col("overtime_pay") + F.col("back_pay")) \
        .select(F.col("id_gg").cast("long").alias("id_gg"), "ho_va_ten", "working_status", *AMOUNTS)


def run_payroll(src: Sources, month: dt.date, first_month: dt.date, lag: int, path: str) -> DataFrame:
    """Store a month's :func:`pay_slips` in place of an earlier run of it; return the stored slips.

    Pay rows without a staff id get no slip and are stored under
    ``quarantine``, by month too.  Other months stay as they are.
    """
    month, first_month = month.replace(day=1), first_month.replace(day=1)
    unknown = Payroll(src, Period.month(month.year, month.month)).pay_typed.where(F.col("id_gg").isNull()).withColumn("month", F.lit(month))
    MonthlyTable(src.spark, f"{path}/quarantine", unknown.schema, "month").replace(unknown, [month])
    slips = MonthlyTable(src.spark, f"{path}/slips", SLIPS, "month")
    # A row per teacher; kept, since writing by month reads its input twice.
    slips.replace(pay_slips(src, month, first_month, lag).checkpoint().withColumn("month", F.lit(month)), [month])
    return slips.read(months=[month]).drop("month")
