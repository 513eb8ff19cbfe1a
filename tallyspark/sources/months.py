"""Tables stored by calendar month, of which single months can be replaced.

A replaced month gets new files beside the old ones.  Which files count for
each month stands in a small list that is committed last: readers see all
months of a run or none, and the files of other months are not touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tallyspark.functions.calendar import month_start
from tallyspark.operators.latest import latest_per_key
from tallyspark.operators.membership import possible_members
from tallyspark.sources.store import VersionedTable

MONTH, RUN = StructField("_month", DateType()), StructField("_run", StringType())
UNDATED = dt.date(1900, 1, 1)  # the month of rows without a date
CHANGES = ("added", "corrected", "moved_in", "moved_out")


class MonthlyTable:
    """Rows in partitions by the month of ``date_col``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, date_col: str = "date_created"):
        self.spark, self.path, self.schema, self.date_col = spark, path.rstrip("/"), schema, date_col
        self.lists = VersionedTable(spark, f"{self.path}/months")

    def runs(self) -> dict[dt.date, str]:
        """The run whose files count, for each month (one entry a month)."""
        return {r._month: r._run for r in self.lists.read(StructType([MONTH, RUN])).collect()}

    def month(self) -> Column:
        """The month that a row belongs to."""
        return F.coalesce(month_start(F.col(self.date_col)), F.lit(UNDATED))

    def read(self, start: dt.date | None = None, end: dt.date | None = None, months: list[dt.date] | None = None,
             keep_month: bool = False) -> DataFrame:
        """The stored rows; with ``start`` and ``end``, or ``months``, only the partitions of these months are read."""
        runs = {m: run for m, run in self.runs().items() if (months is None or m in months)
                and (start is None or m >= start.replace(day=1)) and (end is None or m <= end)}
        schema = StructType([*self.schema.fields, MONTH, RUN])
        if not runs:
            rows = self.spark.createDataFrame([], schema)
        else:
            counts = F.create_map(*[F.lit(x) for item in sorted(runs.items()) for x in item])
            rows = self.spark.read.schema(schema).parquet(f"{self.path}/data") \
                .where(F.col("_month").isin(list(runs)) & (F.col("_run") == counts[F.col("_month")]))
        return rows.drop("_run") if keep_month else rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, months: list[dt.date], tag: int = 0) -> None:
        """Store ``rows``, which all lie in ``months``, in place of what these months held.

        Tasks take ranges of time, so a month gets as many files as its size needs.
        """
        run = uuid.uuid4().hex
        rows.select(*self.schema.names).withColumn("_month", self.month()).withColumn("_run", F.lit(run)) \
            .repartitionByRange("_month", self.date_col).sortWithinPartitions("_month", self.date_col) \
            .write.mode("append").partitionBy("_month", "_run").parquet(f"{self.path}/data")
        listed = self.runs() | {m: run for m in months}
        self.lists.write(self.spark.createDataFrame(sorted(listed.items()), StructType([MONTH, RUN])).coalesce(1), tag)

    def return_to(self, tag: int) -> bool:
        """Make the state that was stored last under ``tag`` the current one again; False if there is none."""
        kept = [v for v in self.lists.committed() if v.tag == tag]
        if kept and kept[-1] != self.lists.latest():
            self.lists.write(self.spark.read.parquet(f"{kept[-1].path}/data").coalesce(1), tag)
        return bool(kept)


def refresh(table: MonthlyTable, arriving: DataFrame, id_col: str = "id", version_col: str = "updated_at") -> DataFrame:
    """Bring stored current rows up to date with newly landed versions; one row per month that changed.

    Returns month, rows_before, rows_after and how many ids were added,
    corrected in place, moved in from and moved out to another month.  Only
    the months returned are written again.  Versions that are not newer than
    the stored one, repeated rows and rows without an id or version change nothing.
    """
    landed = arriving.where(F.col(id_col).isNotNull() & F.col(version_col).isNotNull())
    if table.runs():
        newest = landed.groupBy(id_col).agg(F.max(version_col).alias(version_col))
        held = table.read(keep_month=True).select(F.col(id_col).alias("_held"), F.col(version_col).alias("_held_version"), F.col("_month").alias("_from"))
        held = possible_members(held, "_held", newest, id_col)
        newer = newest.join(held, F.col(id_col) == F.col("_held"), "left") \
            .where(F.col("_held").isNull() | (F.col(version_col) > F.col("_held_version"))).select(id_col, "_from")
        # Both sides are spread by id, so the full rows are shuffled once.
        changed = latest_per_key(possible_members(landed, id_col, newer, id_col), [id_col], [F.col(version_col).desc()]).join(newer, id_col)
    else:  # nothing is stored to compare with
        changed = latest_per_key(landed, [id_col], [F.col(version_col).desc()]).withColumn("_from", F.lit(None).cast("date"))
    # All rows of the first refresh and a few of each later one, used for the report and for the months' new content.
    changed = changed.withColumn("_to", table.month()).checkpoint()

    new, stays = F.col("_from").isNull(), F.col("_from") == F.col("_to")
    there = F.struct(F.col("_to").alias("month"), *[F.coalesce(c, F.lit(False)).cast("long").alias(n) for n, c in
                                                    zip(CHANGES, (new, stays, ~stays, F.lit(False)))])
    left = F.struct(F.when(~stays, F.col("_from")).alias("month"), *[F.lit(n == "moved_out").cast("long").alias(n) for n in CHANGES])
    moves = changed.select(F.inline(F.array(there, left))).where("month IS NOT NULL").groupBy("month") \
        .agg(*[F.sum(n).alias(n) for n in CHANGES]).collect()
    months = [r.month for r in moves]
    stored = table.read(months=months, keep_month=True)
    before = {r._month: r["count"] for r in stored.groupBy("_month").count().collect()}
    if months:
        rows = changed.select(*table.schema.names)
        if before:
            rows = stored.join(changed.select(id_col), id_col, "left_anti").select(*table.schema.names).union(rows)
        table.replace(rows, months)
    report = [(r.month, before.get(r.month, 0), before.get(r.month, 0) + r.added + r.moved_in - r.moved_out, *r[1:]) for r in moves]
    return table.spark.createDataFrame(report, "month date, rows_before long, rows_after long, " + ", ".join(f"{n} long" for n in CHANGES))
