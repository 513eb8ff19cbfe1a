"""Lessons summed by class, teacher and day: the small table that revenue reports can read instead of all lessons.

The summary is kept up to date from changes alone: a newer version of a lesson
takes back what the version before it added.  Sums are decimals, so the result
does not depend on the order or number of the loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from tallyspark.functions.numeric import exact
from tallyspark.sources.schemas import LESSON_DETAILS
from tallyspark.sources.store import source_key
from tallyspark.sources.tables import read_table
from tallyspark.streaming.upserts import CurrentRowsAggregate

KEYS = ("lop_id", "gv_id", "day")
SUMS = ("hours", "revenue", "midnight_revenue")
SUMMARY = StructType([StructField("lop_id", LongType()), StructField("gv_id", LongType()), StructField("day", DateType()),
                      StructField("lesson_rows", LongType()), *[StructField(c, DecimalType(38, 6)) for c in SUMS]])


def shares(lessons: DataFrame) -> DataFrame:
    """What each lesson row adds to the summary; missing hours and prices add 0."""
    price, hours = (F.coalesce(exact(F.col(c)), F.lit(0)) for c in ("price", "giohoc"))
    ts = F.col("date_created")
    return lessons.select("lop_id", "gv_id", F.to_date(ts).alias("day"), F.lit(1).cast("long").alias("lesson_rows"), hours.alias("hours"),
                          price.alias("revenue"), F.when(ts == F.to_date(ts).cast("timestamp_ntz"), price).otherwise(F.lit(0)).alias("midnight_revenue"))


def summed(lessons: DataFrame, parts: int | None = None) -> DataFrame:
    """The summary of current lesson rows, computed in one go (in ``parts`` tasks if given)."""
    rows = shares(lessons)
    if parts:
        rows = rows.repartition(parts, *KEYS)
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in ("lesson_rows", *SUMS)])


def summary_store(spark: SparkSession, base_dir: str, root: str) -> CurrentRowsAggregate:
    """The stored summary of one source folder; call it with landed rows and the next load number."""
    return CurrentRowsAggregate(spark, f"{root}/lesson_days/{source_key(base_dir)}", LESSON_DETAILS, "id", "updated_at",
                                shares, KEYS, ("lesson_rows", *SUMS), "lesson_rows", SUMMARY)


def update_lesson_days(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Bring the stored summary up to date with the landed lessons; return it with sums as doubles."""
    store = summary_store(spark, base_dir, root)
    store(read_table(spark, base_dir, "lesson_details"), store.segments.last_tag())
    return store.result().select(*KEYS, "lesson_rows", *[F.col(c).cast("double").alias(c) for c in SUMS])
