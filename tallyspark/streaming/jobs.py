"""Streaming jobs over the lesson-detail, check-in and status exports.

Each job reads its export as a file stream, processes what has arrived
(``availableNow``), saves its progress in the shared folder, and returns its
table as committed.  Stopping and restarting resumes from the saved progress
without losing or doubling rows.  Sums are kept by class and by contract, and
meet the class and contract tables when the result is read, so a class that
moves or a contract that closes later counts as it stands now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StructField,
                               StructType, TimestampNTZType)

from tallyspark.functions.calendar import month_start
from tallyspark.params import CONTRACT_CLOSED, STUDENT_STATUS_TRANSFER, TRANSFER_FEE_RATE
from tallyspark.sources.schemas import LESSON_DETAILS
from tallyspark.sources.store import Segments, VersionedFolder, source_key
from tallyspark.sources.tables import Sources, current_versions, read_table
from tallyspark.streaming.sources import landing, read_stream
from tallyspark.streaming.upserts import BUCKET, CurrentRowsAggregate, bucket_of, in_buckets, touched_buckets


def _job_dir(root: str, job: str, base_dir: str) -> str:
    return f"{root}/stream_state/{job}/{source_key(base_dir)}"


def _run(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None, handler,
         segments: Segments, job_dir: str) -> None:
    """Hand what has arrived of the export ``name`` to ``handler``, each landing with progress of its own.

    Batches count from 0 in each landing; their numbers go on from the last
    one committed before it, so that no batch takes another's for its own.
    """
    landed = landing(spark, base_dir, name)
    starts = VersionedFolder(spark, f"{job_dir}/landings/{landed}")
    if starts.latest() is None:
        starts.commit(starts.begin(segments.last_tag()))
    first = starts.latest().tag
    query = read_stream(spark, base_dir, name, max_files_per_trigger).writeStream \
        .foreachBatch(lambda batch, batch_id: handler(batch, first + batch_id)) \
        .option("checkpointLocation", f"{job_dir}/progress/{landed}") \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _sum_by(df: DataFrame, keys, measures) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def lesson_details_merge(spark: SparkSession, base_dir: str, root: str,
                         max_files_per_trigger: int | None = None, buckets: int = 64,
                         compact_every: int = 20) -> DataFrame:
    """Keep the current lesson table (one row per id, latest ``updated_at``) from the stream."""
    job_dir = _job_dir(root, "lesson_details_merge", base_dir)
    handler = CurrentRowsAggregate(spark, f"{job_dir}/state", LESSON_DETAILS, "id", "updated_at",
                                   buckets=buckets, compact_every=compact_every)
    _run(spark, base_dir, "lesson_details", max_files_per_trigger, handler, handler.segments, job_dir)
    return handler.state()


REVENUE_DAY_STATE = _schema(("id", LongType()), ("updated_at", TimestampNTZType()), ("lop_id", LongType()),
                            ("date_created", TimestampNTZType()), ("price", DoubleType()))
REVENUE_DAY = _schema(("lop_id", LongType()), ("day", DateType()), ("revenue", DoubleType()),
                      ("lesson_rows", LongType()))


def stream_revenue_branch_day(spark: SparkSession, base_dir: str, root: str,
                              max_files_per_trigger: int | None = None, buckets: int = 64,
                              compact_every: int = 20) -> DataFrame:
    """Revenue per branch and lesson day over current lesson rows, kept up to date."""

    def contribute(rows: DataFrame) -> DataFrame:
        return rows.select(
            "lop_id", F.to_date("date_created").alias("day"),
            F.coalesce(F.col("price"), F.lit(0.0)).alias("revenue"), F.lit(1).cast("bigint").alias("lesson_rows"))

    job_dir = _job_dir(root, "stream_revenue_branch_day", base_dir)
    handler = CurrentRowsAggregate(spark, f"{job_dir}/state", REVENUE_DAY_STATE, "id", "updated_at",
                                   contribute, ["lop_id", "day"], ["revenue", "lesson_rows"],
                                   "lesson_rows", REVENUE_DAY, buckets, compact_every)
    _run(spark, base_dir, "lesson_details", max_files_per_trigger, handler, handler.segments, job_dir)
    classes = Sources(spark, base_dir).classes.where(F.col("lop_cn").isNotNull()).select("lop_id", "lop_cn")
    return _sum_by(handler.result().join(classes, "lop_id"), ["lop_cn", "day"], ["revenue", "lesson_rows"])


HOURS_DAY_STATE = _schema(("id", LongType()), ("updated_at", TimestampNTZType()), ("giaovien", LongType()),
                          ("date_created", TimestampNTZType()), ("sogio", DoubleType()))
HOURS_DAY = _schema(("giaovien", LongType()), ("day", DateType()), ("sessions", LongType()),
                    ("hours", DoubleType()))


def stream_attendance_hours_day(spark: SparkSession, base_dir: str, root: str,
                                max_files_per_trigger: int | None = None, buckets: int = 64,
                                compact_every: int = 20) -> DataFrame:
    """Sessions and hours per teacher and day over current check-ins, kept up to date."""

    def contribute(rows: DataFrame) -> DataFrame:
        return rows.select("giaovien", F.to_date("date_created").alias("day"),
                           F.lit(1).cast("bigint").alias("sessions"),
                           F.coalesce(F.col("sogio"), F.lit(0.0)).alias("hours"))

    job_dir = _job_dir(root, "stream_attendance_hours_day", base_dir)
    handler = CurrentRowsAggregate(spark, f"{job_dir}/state", HOURS_DAY_STATE, "id", "updated_at",
                                   contribute, ["giaovien", "day"], ["sessions", "hours"],
                                   "sessions", HOURS_DAY, buckets, compact_every)
    _run(spark, base_dir, "attendance", max_files_per_trigger, handler, handler.segments, job_dir)
    return handler.result()


TRANSFER_SEEN = _schema(("id", LongType()), (BUCKET, IntegerType()))
TRANSFER_MONTH = _schema(("ketoan_id", LongType()), ("month", DateType()), ("transfers", LongType()),
                         ("fee", DoubleType()))


def stream_transfer_fee_branch_month(spark: SparkSession, base_dir: str, root: str,
                                     max_files_per_trigger: int | None = None, buckets: int = 64,
                                     compact_every: int = 20) -> DataFrame:
    """Transfer fees per branch and month from the status stream (each status id once)."""
    job_dir = _job_dir(root, "stream_transfer_fee_branch_month", base_dir)
    segments = Segments(spark, f"{job_dir}/state", compact_every)
    measures = ["transfers", "fee"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_id + 1
        if segments.last_tag() >= tag:
            return
        arriving = batch.where(F.col("id").isNotNull()).dropDuplicates(["id"]) \
            .withColumn(BUCKET, bucket_of(F.col("id"), buckets)).persist()
        seen = segments.read("seen", TRANSFER_SEEN)
        fresh = arriving.join(in_buckets(seen, touched_buckets(arriving)), [BUCKET, "id"], "left_anti")
        delta = fresh.where(F.col("status") == STUDENT_STATUS_TRANSFER) \
            .select("ketoan_id", month_start(F.col("created_at")).alias("month"),
                    F.lit(1).cast("bigint").alias("transfers"),
                    (F.lit(TRANSFER_FEE_RATE) * F.coalesce(F.col("is_price"), F.lit(0.0))).alias("fee"))
        base = segments.due_for_base()
        if base:
            tables = {"seen": seen.unionByName(fresh.select("id", BUCKET)),
                      "result": _sum_by(segments.read("result", TRANSFER_MONTH).unionByName(delta),
                                        ["ketoan_id", "month"], measures)}
        else:
            tables = {"seen": fresh.select("id", BUCKET),
                      "result": _sum_by(delta, ["ketoan_id", "month"], measures)}
        segments.commit(tables, tag, base, {"seen": [BUCKET]})
        arriving.unpersist()

    _run(spark, base_dir, "student_statuses", max_files_per_trigger, handle, segments, job_dir)
    contracts = current_versions(read_table(spark, base_dir, "contracts"), "ketoan_id", "updated_at")
    closed = contracts.where(F.col("deleted_at").isNull() & (F.col("ketoan_active") == CONTRACT_CLOSED) &
                             F.col("ketoan_coso").isNotNull()).select("ketoan_id", "ketoan_coso")
    return _sum_by(segments.read("result", TRANSFER_MONTH).join(closed, "ketoan_id"), ["ketoan_coso", "month"], measures)


MONITOR_SEEN = _schema(("id", LongType()), ("updated_at", TimestampNTZType()), ("created_at", TimestampNTZType()),
                       (BUCKET, IntegerType()))
MONITOR = _schema(("arrival_day", DateType()), ("received", LongType()), ("late", LongType()),
                  ("corrections", LongType()))


def stream_late_lesson_monitor(spark: SparkSession, base_dir: str, root: str, late_days: int = 7,
                               max_files_per_trigger: int | None = None, buckets: int = 64,
                               compact_every: int = 20) -> DataFrame:
    """Per arrival day: lesson versions received, received late, and corrections.

    A version is a correction unless it is the earliest ``updated_at`` of its
    id; when an even earlier version arrives later, the formerly earliest one
    becomes a correction on its own arrival day.
    """
    job_dir = _job_dir(root, "stream_late_lesson_monitor", base_dir)
    segments = Segments(spark, f"{job_dir}/state", compact_every)
    measures = ["received", "late", "corrections"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = batch_id + 1
        if segments.last_tag() >= tag:
            return
        all_seen = segments.read("seen", MONITOR_SEEN)
        arriving = batch.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()) \
            .dropDuplicates(["id", "updated_at"]).withColumn(BUCKET, bucket_of(F.col("id"), buckets)).persist()
        seen = in_buckets(all_seen, touched_buckets(arriving))
        fresh = arriving.join(seen.select(BUCKET, "id", "updated_at"), [BUCKET, "id", "updated_at"], "left_anti")
        ids = fresh.select(BUCKET, "id").distinct()
        old_first = seen.join(ids, [BUCKET, "id"], "left_semi") \
            .groupBy("id").agg(F.min_by(F.struct("updated_at", "created_at"), "updated_at").alias("_f"))
        new_first = fresh.groupBy("id").agg(F.min("updated_at").alias("_new_min"))
        firsts = new_first.join(old_first, "id", "left").select(
            "id", F.least(F.col("_new_min"), F.col("_f.updated_at")).alias("_min"),
            F.col("_f.updated_at").alias("_old_min"), F.col("_f.created_at").alias("_old_created"))
        late = F.col("created_at") > F.timestamp_add("DAY", F.lit(late_days), F.col("date_created"))
        arrivals = fresh.join(firsts.select("id", "_min"), "id").select(
            F.to_date("created_at").alias("arrival_day"), F.lit(1).cast("bigint").alias("received"),
            F.when(late, 1).otherwise(0).cast("bigint").alias("late"),
            F.when(F.col("updated_at") != F.col("_min"), 1).otherwise(0).cast("bigint").alias("corrections"))
        demoted = firsts.where(F.col("_old_min").isNotNull() & (F.col("_min") < F.col("_old_min"))).select(
            F.to_date("_old_created").alias("arrival_day"), F.lit(0).cast("bigint").alias("received"),
            F.lit(0).cast("bigint").alias("late"), F.lit(1).cast("bigint").alias("corrections"))
        delta = arrivals.unionByName(demoted)
        base = segments.due_for_base()
        new_seen = fresh.select("id", "updated_at", "created_at", BUCKET)
        if base:
            tables = {"seen": all_seen.unionByName(new_seen),
                      "result": _sum_by(segments.read("result", MONITOR).unionByName(delta),
                                        ["arrival_day"], measures)}
        else:
            tables = {"seen": new_seen, "result": _sum_by(delta, ["arrival_day"], measures)}
        segments.commit(tables, tag, base, {"seen": [BUCKET]})
        arriving.unpersist()

    _run(spark, base_dir, "lesson_details", max_files_per_trigger, handle, segments, job_dir)
    return _sum_by(segments.read("result", MONITOR), ["arrival_day"], measures)
