"""Students taught per branch over any number of months, from stored monthly sketches.

A sketch holds which students a branch taught in a month in a few kilobytes,
whatever their number.  Sketches of several months merge into that of the whole
time, so a question about another number of months reads no lessons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegerType, StructField, StructType

from tallyspark.functions.calendar import month_start
from tallyspark.sources.store import VersionedTable, source_key, source_state
from tallyspark.sources.tables import Sources, table_path

SKETCHES = StructType([StructField("lop_cn", IntegerType()), StructField("month", DateType()), StructField("students", BinaryType())])
LG_BINS = 14  # 2**14 bins: a standard error of about 0.8 %


def monthly_sketches(src: Sources) -> DataFrame:
    """lop_cn, month and a sketch of the students taught there then."""
    taught = src.lessons.select("lop_id", "ketoan_id", month_start(F.col("date_created")).alias("month")).distinct()
    branches = src.classes.where(F.col("lop_cn").isNotNull()).select("lop_id", "lop_cn")
    return taught.join(branches, "lop_id").join(src.contracts.select("ketoan_id", "hv_id"), "ketoan_id") \
        .groupBy("lop_cn", "month").agg(F.hll_sketch_agg("hv_id", F.lit(LG_BINS)).alias("students"))


def stored_sketches(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """The sketches of a source folder, written when its files have changed since."""
    state = source_state(spark, [table_path(base_dir, t) for t in ("lesson_details", "classes", "contracts")])
    table = VersionedTable(spark, f"{root}/student_sketches/{source_key(base_dir)}/{state}")
    if table.latest() is None:
        table.write(monthly_sketches(Sources(spark, base_dir)))
    return table.read(SKETCHES)


def students_over_months(sketches: DataFrame, n: int) -> DataFrame:
    """lop_cn, month and about how many students the branch taught in the ``n`` months up to it.

    Months run without gaps from a branch's first to its last; one student
    taught in several of them counts once.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    months = sketches.groupBy("lop_cn").agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months")) \
        .select("lop_cn", F.explode("months").alias("month"))
    # A branch has one row a month here, so its window is small.
    recent = Window.partitionBy("lop_cn").orderBy("month").rowsBetween(1 - n, 0)
    merged = F.hll_sketch_estimate(F.hll_union_agg("students").over(recent))
    return months.join(sketches, ["lop_cn", "month"], "left").select("lop_cn", "month", F.coalesce(merged, F.lit(0)).alias("students"))
