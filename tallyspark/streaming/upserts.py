"""Micro-batch upserts: current rows per id, and aggregates that follow corrections.

Each micro-batch (``foreachBatch``) looks up the ids it carries in the state,
keeps the rows that are newer than the stored version, and commits a segment
holding only those rows and the aggregate deltas they cause, tagged with the
batch id.  A batch re-delivered after a failure finds its tag committed and
is skipped, so every row is applied exactly once.

State segments are partitioned by a hash bucket of the id; a batch collects
the bucket numbers it touches (at most the bucket count) and filters the state
scan on them, so only those partitions are read.  Every
``compact_every`` batches a full base is written instead of a delta.

Aggregates are maintained by deltas: when a newer version of an id arrives,
the contribution of the version it replaces is subtracted and its own is
added, so late and corrected rows move money between groups without a
recomputation of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyspark.operators.latest import latest_per_key
from tallyspark.sources.store import Segments

BUCKET = "_bucket"


def bucket_of(c: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def touched_buckets(df: DataFrame) -> list[int]:
    """Bucket numbers present in ``df`` (at most the bucket count, so a bounded collect)."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def in_buckets(stored: DataFrame, buckets: list[int]) -> DataFrame:
    """Restrict a bucket-partitioned state scan to the given buckets (partition pruning)."""
    return stored.where(F.col(BUCKET).isin(buckets)) if buckets else stored.limit(0)


def with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BUCKET, IntegerType(), True)])


class CurrentRowsAggregate:
    """foreachBatch handler keeping current rows per id and, optionally, a grouped sum.

    ``contribute(rows)`` maps state rows to (keys..., measures...) contributions
    of one row each; measures are summed per key.  ``count_measure`` names the
    measure that counts rows: a group whose count returns to 0 is removed.
    """

    def __init__(self, spark: SparkSession, folder: str, state_schema: StructType, id_col: str,
                 version_col: str, contribute: Callable[[DataFrame], DataFrame] | None = None,
                 keys: Sequence[str] = (), measures: Sequence[str] = (), count_measure: str | None = None,
                 result_schema: StructType | None = None, buckets: int = 64, compact_every: int = 20):
        self.spark = spark
        self.segments = Segments(spark, folder, compact_every)
        self.state_schema = state_schema
        self.id_col, self.version_col = id_col, version_col
        self.contribute = contribute
        self.keys, self.measures = list(keys), list(measures)
        self.count_measure = count_measure
        self.result_schema = result_schema
        self.buckets = buckets

    def _stored(self) -> DataFrame:
        return self.segments.read("current", with_bucket(self.state_schema))

    def state(self) -> DataFrame:
        """Current rows: per id the latest stored version.

        A segment has each id once, and only in a newer version than the
        segments before it.  So the first one, which is the largest, is
        compared with no more than the ids that came later.
        """
        cols = [f.name for f in self.state_schema.fields]
        chain = self.segments.chain()
        first, later = (self.segments.read("current", with_bucket(self.state_schema), part).select(*cols) for part in (chain[:1], chain[1:]))
        if len(chain) < 2:
            return first
        return first.join(later.select(self.id_col), self.id_col, "left_anti") \
            .unionByName(latest_per_key(later, [self.id_col], [F.col(self.version_col).desc()]))

    def _fold(self, deltas: DataFrame, drop_empty: bool = True) -> DataFrame:
        merged = deltas.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        if self.count_measure and drop_empty:
            merged = merged.where(F.col(self.count_measure) != 0)
        return merged.select(*[F.col(f.name).cast(f.dataType) for f in self.result_schema.fields])

    def result(self) -> DataFrame:
        """The sums per key over all segments; a single segment has each key once already."""
        segments = self.segments.chain()
        stored = self.segments.read("result", self.result_schema, segments)
        if len(segments) > 1:
            return self._fold(stored)
        return stored.where(F.col(self.count_measure) != 0) if self.count_measure else stored

    def _newer(self, newest: DataFrame) -> DataFrame:
        """The rows of ``newest`` that are newer than the stored version, which stands beside them in ``_old_`` columns."""
        cols = [f.name for f in self.state_schema.fields]
        stored = in_buckets(self._stored(), touched_buckets(newest))
        # Every step goes by id alone, as ``newest`` is spread, so stored rows are shuffled once.
        touched = stored.join(newest.select(self.id_col), self.id_col, "left_semi")
        old = latest_per_key(touched, [self.id_col], [F.col(self.version_col).desc()]) \
            .select(*[F.col(c).alias(f"_old_{c}") for c in cols])
        candidates = newest.join(old, newest[self.id_col] == old[f"_old_{self.id_col}"], "left")
        return candidates.where(F.col(f"_old_{self.version_col}").isNull() |
                                (F.col(self.version_col) > F.col(f"_old_{self.version_col}")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = batch_id + 1
        if self.segments.last_tag() >= tag:
            return
        cols = [f.name for f in self.state_schema.fields]
        newest = latest_per_key(batch.where(F.col(self.id_col).isNotNull()).select(*cols),
                                [self.id_col], [F.col(self.version_col).desc()]) \
            .withColumn(BUCKET, bucket_of(F.col(self.id_col), self.buckets)).persist()
        stored, base = bool(self.segments.chain()), self.segments.due_for_base()
        # Without anything stored, no row can be older than the stored version or replace one.
        changed = self._newer(newest) if stored else newest
        if self.contribute is None:
            changed = changed.select(*cols, BUCKET)  # replaced versions matter to sums only
        if stored and (base or self.contribute is not None):
            changed.persist()  # read more than once
        new_rows = changed.select(*cols, BUCKET)
        tables = {"current": self.state().withColumn(BUCKET, bucket_of(F.col(self.id_col), self.buckets))
                  .join(new_rows.select(self.id_col), self.id_col, "left_anti").unionByName(new_rows)
                  if base else new_rows}
        if self.contribute is not None:
            deltas = self.contribute(new_rows.select(*cols)).select(*self.keys, *self.measures)
            if stored:
                replaced = changed.where(F.col(f"_old_{self.id_col}").isNotNull()) \
                    .select(*[F.col(f"_old_{c}").alias(c) for c in cols])
                deltas = deltas.unionByName(
                    self.contribute(replaced).select(*self.keys, *[(-F.col(m)).alias(m) for m in self.measures]))
            if base:
                deltas = self.segments.read("result", self.result_schema).unionByName(deltas)
            tables["result"] = self._fold(deltas, drop_empty=base)
        self.segments.commit(tables, tag, base, {"current": [BUCKET]})
        changed.unpersist()
        newest.unpersist()
