"""Reports on lessons as planned, claimed and paid: schedules kept, hours claimed twice, margins of classes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import month_start, weekday
from tallyspark.functions.numeric import exact, exact_sum
from tallyspark.operators.names import membership
from tallyspark.params import RUNNING_CLASS_STATUSES, Period
from tallyspark.plans.payroll import Payroll
from tallyspark.sources.tables import Sources

HOUR = 3_600_000_000  # microseconds


def double_claimed_hours(src: Sources) -> DataFrame:
    """Per teacher and day with overlapping check-ins: hours claimed, hours covered and the difference.

    Check-ins are walked through by their start; each covers what lies after
    the latest end so far.  Times are whole microseconds, so touching
    check-ins never count as overlapping.
    """
    start = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col("date_created"))
    spans = src.attendance.where("sogio > 0").select(
        "giaovien", F.to_date("date_created").alias("day"), start.alias("start"), F.round(F.col("sogio") * HOUR).cast("long").alias("length"))
    by_day = Window.partitionBy("giaovien", "day").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    reached = F.greatest("start", F.coalesce(F.max(end).over(by_day), F.col("start")))
    sums = (spans.withColumn("covered", F.greatest(F.lit(0), end - reached)).groupBy("giaovien", "day")
            .agg(F.count(F.lit(1)).alias("checkins"), F.sum("length").alias("claimed"), F.sum("covered").alias("covered")))
    hours = {f"{name}_hours": amount / F.lit(float(HOUR)) for name, amount in (
        ("claimed", F.col("claimed")), ("covered", F.col("covered")), ("double", F.col("claimed") - F.col("covered")))}
    return sums.where("claimed > covered").select("giaovien", "day", "checkins", *[c.alias(name) for name, c in hours.items()])


def schedule_fulfilment_month(src: Sources, period: Period) -> DataFrame:
    """Per running class and month: scheduled days, those held and missed, and days taught beside the schedule."""
    period = replace(period, whole_days=True)
    running = src.classes.where(F.col("lop_status").isin(*RUNNING_CLASS_STATUSES) & F.col("deleted_at").isNull()).select("lop_id", "lop_cn")
    lines = (src.schedules.where(F.col("weekday").between(0, 6)).groupBy("lop_id", "weekday")
             .agg(F.greatest(F.to_date(F.min("created_at")), F.lit(period.start)).alias("since")))
    first = F.date_add("since", F.pmod(F.col("weekday") - weekday(F.col("since")), F.lit(7)))
    planned = (lines.withColumn("first", first).where(F.col("first") <= F.lit(period.end))
               .select("lop_id", F.explode(F.sequence("first", F.lit(period.end), F.expr("interval 7 days"))).alias("day"))
               .withColumns({"planned": F.lit(1), "taught": F.lit(0)}))
    taught = (src.during("attendance", period).select("lop_id", F.to_date("date_created").alias("day")).distinct()
              .withColumns({"planned": F.lit(0), "taught": F.lit(1)}))
    days = (planned.unionByName(taught).groupBy("lop_id", "day").agg(F.max("planned").alias("planned"), F.max("taught").alias("taught")))
    months = days.groupBy("lop_id", month_start(F.col("day")).alias("month")).agg(
        F.count_if(F.col("planned") == 1).alias("scheduled"),
        F.count_if((F.col("planned") == 1) & (F.col("taught") == 1)).alias("held"),
        F.count_if((F.col("planned") == 1) & (F.col("taught") == 0)).alias("missed"),
        F.count_if(F.col("planned") == 0).alias("extra"))
    return months.join(running, "lop_id").select("lop_id", "month", "lop_cn", "scheduled", "held", "missed", "extra")


def class_margin(src: Sources, period: Period, central_ids) -> DataFrame:
    """Per class: revenue less the out-of-hours pay and the share of fixed salaries spent on it.

    A teacher's prorated salary is spread over the classes taught in rostered
    hours, by those hours; central staff's salary belongs to no class.
    """
    period = replace(period, whole_days=True)
    lesson_revenue = src.during("lesson_details", period).groupBy("lop_id").agg(exact_sum(exact(F.col("price"))).alias("revenue"))
    rows = Payroll(src, period).matched.where(F.col("status").isin("in", "out"))
    taught = rows.groupBy("id_gg", "lop_id", "salary_prorated").agg(
        F.sum(F.when(F.col("status") == "in", F.col("hours"))).alias("hours"), F.sum(F.when(F.col("status") == "out", F.col("pay"))).alias("pay"))
    everywhere = F.sum("hours").over(Window.partitionBy("id_gg"))
    salary = F.when(~F.col("central"), F.col("salary_prorated") * F.try_divide("hours", everywhere))
    costs = membership(taught, "id_gg", central_ids, "central").withColumn("salary", salary).groupBy("lop_id").agg(
        F.sum("pay").alias("overtime_pay"), F.sum("salary").alias("fixed_salary"))
    both = lesson_revenue.join(costs, "lop_id", "full").na.fill(0.0, ["revenue", "overtime_pay", "fixed_salary"])
    return both.join(src.classes.select("lop_id", "lop_cn"), "lop_id", "left").select(
        "lop_id", "lop_cn", "revenue", "overtime_pay", "fixed_salary",
        (F.col("revenue") - F.col("overtime_pay") - F.col("fixed_salary")).alias("margin"))
