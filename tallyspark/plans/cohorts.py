"""How long students stay and what they bring in, by the month in which they started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import month_start
from tallyspark.functions.numeric import exact
from tallyspark.params import TEST_STUDENT_ID
from tallyspark.sources.tables import Sources


def student_cohort_revenue(src: Sources) -> DataFrame:
    """Per branch, starting month and months since: students still taught, their share of the cohort, and revenue.

    Lessons are summed by contract, class and month before anything is looked
    up; from there on, rows are student months.
    """
    lessons = src.lessons.groupBy("ketoan_id", "lop_id", month_start(F.col("date_created")).alias("month")) \
        .agg(F.sum(exact(F.col("price"))).alias("revenue"))
    students = src.students.where(F.col("deleted_at").isNull() & (F.col("hv_id") != TEST_STUDENT_ID)).select("hv_id")
    contracts = src.contracts.select("ketoan_id", "hv_id").join(students, "hv_id", "left_semi")
    branches = src.classes.where(F.col("lop_cn").isNotNull()).select("lop_id", "lop_cn")
    months = lessons.join(branches, "lop_id").join(contracts, "ketoan_id").groupBy("lop_cn", "hv_id", "month") \
        .agg(F.sum("revenue").alias("revenue"))
    started = F.min("month").over(Window.partitionBy("lop_cn", "hv_id"))
    ages = months.withColumn("cohort", started) \
        .withColumn("age", F.months_between("month", "cohort").cast("int")).groupBy("lop_cn", "cohort", "age") \
        .agg(F.count(F.lit(1)).alias("students"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    at_start = F.max("students").over(Window.partitionBy("lop_cn", "cohort"))  # every student was taught in the first month
    return ages.select("lop_cn", "cohort", "age", "students", (F.col("students") / at_start).alias("share"), "revenue")
