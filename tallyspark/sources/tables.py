"""Readers of the landed exports and their current versions.

Exports re-send rows and keep superseded versions.  ``Sources.current(name)``
gives one row per id: the version with the latest ``updated_at`` where the
table is versioned, otherwise one of the (identical) copies.  The same
DataFrame object is handed out on every call, so a report that uses a table
twice produces identical sub-plans that Spark computes once (exchange reuse).
"""

from __future__ import annotations

import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.calendar import during
from tallyspark.operators.latest import latest_per_key
from tallyspark.operators.membership import possible_members
from tallyspark.params import Period
from tallyspark.sources.months import MonthlyTable
from tallyspark.sources.schemas import DATABASE_TABLES, MONTHLY_TABLES, SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export with its fixed schema (column pruning and filters reach the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def current_versions(df: DataFrame, id_col: str, version_col: str | None) -> DataFrame:
    """One row per id: the latest version, or any one of identical copies.

    Rows with a null id are kept apart by the caller (they cannot be current).
    """
    if version_col is None:
        # Rows sharing an id are copies: keep one, with map-side pre-aggregation.
        return df.dropDuplicates([id_col])
    return latest_per_key(df, [id_col], [F.col(version_col).desc()])


def current_versions_where(df: DataFrame, id_col: str, version_col: str, inside: Column, parts: int | None = None) -> DataFrame:
    """The current versions that meet ``inside``, without a shuffle of the other rows.

    Gives the same rows as filtering :func:`current_versions`.  ``inside``
    reaches the scan; of all other rows only id and version are read, and of
    these only the ones whose id may also stand inside are compared, since
    they could replace a version found there.  Rows are compared in ``parts``
    tasks if given, else in as many as the session sets.
    """
    found = df.where(inside)
    others = possible_members(df.where(~F.coalesce(inside, F.lit(False))).select(id_col, version_col), id_col,
                              found.select(id_col), id_col)
    rows = found.withColumn("_found", F.lit(True)) \
        .unionByName(others.withColumn("_found", F.lit(False)), allowMissingColumns=True)
    if parts:
        rows = rows.repartition(parts, id_col)
    # Of equal versions the one inside counts as current.
    return latest_per_key(rows, [id_col], [F.col(version_col).desc(), F.col("_found").desc()]).where("_found").drop("_found")


class Sources:
    """The ten source tables under one folder, raw and current.

    ``deduplicated=True`` declares that the folder already holds current tables
    (as written by the snapshot refresh job), so no version selection is run.
    """

    def __init__(self, spark: SparkSession, base_dir: str, deduplicated: bool = False):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.deduplicated = deduplicated
        self._raw: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}
        self._months: dict[str, MonthlyTable] = {}
        self._during: dict[tuple[str, Period, int | None], DataFrame] = {}
        self.lesson_days: DataFrame | None = None  # a summary of lessons by class, teacher and day to take revenue from

    @classmethod
    def from_snapshots(cls, spark: SparkSession, base_dir: str, root: str) -> "Sources":
        """Sources whose database tables are the current snapshots written by the refresh job.

        Reports over snapshots skip version selection, so period filters and
        column pruning reach the Parquet scan.  The two sheets are read from
        ``base_dir`` as usual.
        """
        from tallyspark.plans.loads import monthly_snapshot, snapshot_path
        from tallyspark.sources.store import VersionedFolder
        src = cls(spark, base_dir, deduplicated=True)
        for name in DATABASE_TABLES:
            if name in MONTHLY_TABLES:
                src._months[name] = monthly_snapshot(spark, base_dir, root, name)
                src._raw[name] = src._months[name].read()
                continue
            latest = VersionedFolder(spark, snapshot_path(root, base_dir, name)).latest()
            if latest is None:
                raise ValueError(f"no committed snapshot of {name} under {root}")
            src._raw[name] = spark.read.schema(SCHEMAS[name]).parquet(f"{latest.path}/current")
        return src

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.base_dir, name)
        return self._raw[name]

    def current(self, name: str) -> DataFrame:
        if name not in self._current:
            raw = self.raw(name)
            if self.deduplicated or name not in DATABASE_TABLES:
                self._current[name] = raw
            else:
                id_col, version_col = DATABASE_TABLES[name]
                if name in ("staff", "classes", "students", "class_schedules"):
                    # Unique by id as exported: nothing to select.
                    self._current[name] = raw
                else:
                    self._current[name] = current_versions(raw, id_col, version_col)
        return self._current[name]

    def during(self, name: str, period: Period, parts: int | None = None) -> DataFrame:
        """Current rows of a fact table whose ``date_created`` lies in the period.

        Over the exports only the period's rows take part in the version
        selection, in ``parts`` tasks if given; over refreshed tables only the
        period's months are read.
        """
        if (name, period, parts) not in self._during:
            inside = during(F.col("date_created"), period)
            if name in self._months:
                rows = self._months[name].read(period.start, period.end).where(inside)
            elif self.deduplicated:
                rows = self.current(name).where(inside)
            else:
                rows = current_versions_where(self.raw(name), *DATABASE_TABLES[name], inside, parts)
            self._during[name, period, parts] = rows
        return self._during[name, period, parts]

    def with_lesson_days(self, summary: DataFrame) -> "Sources":
        """The same sources, with revenue taken from a summary of lessons (see ``plans.lesson_days``)."""
        other = copy.copy(self)
        other.lesson_days = summary
        return other

    def with_rows(self, name: str, condition: Column) -> "Sources":
        """The same sources, where export ``name`` holds only the rows that meet ``condition``."""
        return self.with_table(name, self.raw(name).where(condition))

    def with_table(self, name: str, rows: DataFrame) -> "Sources":
        """The same sources, where export ``name`` holds ``rows``."""
        other = Sources(self.spark, self.base_dir, self.deduplicated)
        other._raw = self._raw | {name: rows}
        return other

    # Short names for the tables reports use most.
    @property
    def staff(self) -> DataFrame:
        return self.current("staff")

    @property
    def classes(self) -> DataFrame:
        return self.current("classes")

    @property
    def students(self) -> DataFrame:
        return self.current("students")

    @property
    def contracts(self) -> DataFrame:
        return self.current("contracts")

    @property
    def schedules(self) -> DataFrame:
        return self.current("class_schedules")

    @property
    def attendance(self) -> DataFrame:
        return self.current("attendance")

    @property
    def lessons(self) -> DataFrame:
        return self.current("lesson_details")

    @property
    def statuses(self) -> DataFrame:
        return self.current("student_statuses")

    @property
    def pay_records(self) -> DataFrame:
        return self.raw("pay_records")

    @property
    def rosters(self) -> DataFrame:
        return self.raw("rosters")
