"""Closing a month: all revenue, all teacher pay and the result of every branch, stored month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

from tallyspark.params import Period
from tallyspark.plans import revenue
from tallyspark.plans.payroll import Payroll
from tallyspark.sources.months import MonthlyTable
from tallyspark.sources.tables import Sources

REVENUE = ("attendance_revenue", "transfer_fee", "completed_revenue")
COST = ("fixed_salary", "overtime_pay")
AMOUNTS = (*REVENUE, "total_revenue", *COST, "total_cost", "result")
NO_BRANCH = 0  # takes the salaries that no branch's hours account for
CLOSED = StructType([StructField("month", DateType()), StructField("branch", IntegerType()), *[StructField(c, DoubleType()) for c in AMOUNTS]])


def branch_results(src: Sources, month: dt.date, central_ids) -> DataFrame:
    """branch and AMOUNTS of a calendar month whose last day counts in full; one row per branch found in any part.

    Every salary counts: what the split over branches leaves out (teachers
    without a rostered hour that month) stands in branch 0.
    """
    period = Period.month(month.year, month.month, whole_days=True)
    payroll = Payroll(src, period).pin()  # three of the parts come from it
    split = payroll.salary_allocation_by_id(central_ids).where(F.col("allocated").isNotNull())
    unsplit = payroll.prorated.join(split.select("id_gg").distinct(), "id_gg", "left_anti") \
        .select(F.lit(NO_BRANCH).alias("lop_cn"), F.col("salary_prorated").alias("allocated"))
    parts = {
        "attendance_revenue": revenue.revenue_branch(src, period),
        "transfer_fee": revenue.transfer_fee_branch(src, period),
        "completed_revenue": revenue.completed_revenue_branch(src, period),
        "fixed_salary": split.select("lop_cn", "allocated").unionByName(unsplit),
        "overtime_pay": payroll.overtime_pay_branch(),
    }
    # The parts stand below each other and are added up once, instead of one join a part.
    rows = None
    for name, part in parts.items():
        branch, amount = part.columns
        named = part.select(F.col(branch).cast("int").alias("branch"), *[(F.col(amount) if n == name else F.lit(0.0)).alias(n) for n in parts])
        rows = named if rows is None else rows.unionByName(named)
    sums = rows.groupBy("branch").agg(*[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in parts])
    total_revenue, total_cost = (sum((F.col(c) for c in cols[1:]), F.col(cols[0])) for cols in (REVENUE, COST))
    return sums.withColumns({"total_revenue": total_revenue, "total_cost": total_cost, "result": total_revenue - total_cost}) \
        .select("branch", *AMOUNTS)


def close_month(src: Sources, month: dt.date, central_ids, path: str) -> DataFrame:
    """Store a month's :func:`branch_results` in place of an earlier close of it; return the stored rows.

    Closes of other months stay as they are; ``MonthlyTable(...).read()`` gives them all.
    """
    month = month.replace(day=1)
    closes = MonthlyTable(src.spark, path, CLOSED, "month")
    closes.replace(branch_results(src, month, central_ids).withColumn("month", F.lit(month)), [month])
    return closes.read(months=[month]).drop("month")
