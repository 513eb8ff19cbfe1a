"""Landing jobs: current snapshots of the exports, period loads, typed sheets.

All outputs are versioned tables (see ``sources.store``): a run adds a
committed version, a rerun on the same input adds an identical one, and a
stopped run leaves nothing that readers would pick up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.calendar import in_period, midnight
from tallyspark.params import Period
from tallyspark.plans.paysheet import roster_grid_rows, typed_pay_sheet
from tallyspark.sources.months import MonthlyTable, refresh
from tallyspark.sources.schemas import ATTENDANCE, DATABASE_TABLES, MONTHLY_TABLES, SCHEMAS
from tallyspark.sources.store import VersionedFolder, VersionedTable, source_key, source_state, write_tables
from tallyspark.sources.tables import current_versions, read_table, table_path


def refresh_snapshots(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Bring the current table of each database export up to date, quarantining rows without an id.

    Fact tables are stored by month, and only months with new or changed rows
    are written again; the other tables are small and written as a whole.
    Returns one row per table: rows read, rows current, rows quarantined.
    """
    summary = []
    for name, (id_col, version_col) in DATABASE_TABLES.items():
        raw = read_table(spark, base_dir, name)
        has_id = F.col(id_col).isNotNull()
        if name in MONTHLY_TABLES:
            table = monthly_snapshot(spark, base_dir, root, name)
            refresh(table, raw, id_col, version_col)
            VersionedTable(spark, f"{table.path}/quarantine").write(raw.where(~has_id))
            read, with_id = raw.agg(F.count("*"), F.count(id_col)).first()
            current = table.read().count()
        else:
            arrived, kept = Observation(), Observation()
            counted = raw.observe(arrived, F.count(F.lit(1)).alias("rows"), F.count(id_col).alias("with_id"))
            write_tables(spark, VersionedFolder(spark, snapshot_path(root, base_dir, name)), {
                "current": current_versions(counted.where(has_id), id_col, version_col).observe(kept, F.count(F.lit(1)).alias("rows")),
                "quarantine": raw.where(~has_id)})
            read, with_id, current = arrived.get["rows"], arrived.get["with_id"], kept.get["rows"]
        summary.append((name, read, current, read - with_id))
    return spark.createDataFrame(summary, "source string, rows_read long, rows_current long, rows_quarantined long")


def monthly_snapshot(spark: SparkSession, base_dir: str, root: str, name: str) -> MonthlyTable:
    """The stored months of fact table ``name`` from ``base_dir``."""
    return MonthlyTable(spark, snapshot_path(root, base_dir, name), SCHEMAS[name])


def refresh_lesson_months(spark: SparkSession, base_dir: str, loaded_until: dt.date, root: str) -> DataFrame:
    """What the lessons landed since ``loaded_until`` change in the months stored before (see ``sources.months``).

    The months as they stood before that day are stored once and returned to on
    a later run, so a rerun gives the same report.
    """
    path = table_path(base_dir, "lesson_details")
    table = MonthlyTable(spark, f"{root}/lesson_months/{source_key(base_dir)}/{source_state(spark, [path])}", SCHEMAS["lesson_details"])
    raw, known = read_table(spark, base_dir, "lesson_details"), F.col("updated_at") < midnight(loaded_until)
    tag = int(f"{loaded_until:%Y%m%d}")
    if not table.return_to(tag):
        first = current_versions(raw.where(known & F.col("id").isNotNull()), "id", "updated_at")
        months = [r.month for r in first.select(table.month().alias("month")).distinct().collect()]
        table.replace(first, sorted({*months, *table.runs()}), tag)
    return refresh(table, raw.where(~known), "id", "updated_at")


def snapshot_path(root: str, base_dir: str, name: str) -> str:
    """Folder of the current-table versions of export ``name`` from ``base_dir``."""
    return f"{root}/snapshots/{source_key(base_dir)}/{name}"


def has_snapshots(spark: SparkSession, base_dir: str, root: str) -> bool:
    """Whether every export from ``base_dir`` was refreshed at least once."""
    return all(monthly_snapshot(spark, base_dir, root, name).runs() if name in MONTHLY_TABLES
               else VersionedFolder(spark, snapshot_path(root, base_dir, name)).latest() for name in DATABASE_TABLES)


def load_attendance_period(spark: SparkSession, base_dir: str, period: Period, root: str,
                           buckets: int = 64, compact_every: int = 20) -> DataFrame:
    """Merge the period's check-ins into the attendance store; one current row per id.

    The read is date-bounded (the filter reaches the Parquet scan).  Per id the
    row with the latest ``updated_at`` wins, whether it was stored earlier or
    arrives now; equal copies count once, an older arrival changes nothing.
    A load commits only the rows it changes (looked up by id bucket, so the
    store scan is pruned to the buckets the load touches); every
    ``compact_every`` loads a full base is written.  Rerunning the same period
    changes nothing.
    """
    from tallyspark.streaming.upserts import CurrentRowsAggregate
    in_range = in_period(F.col("date_created"), period.start, period.end)
    arriving = read_table(spark, base_dir, "attendance").where(in_range)
    store = CurrentRowsAggregate(spark, f"{root}/attendance_current/{source_key(base_dir)}", ATTENDANCE,
                                 "id", "updated_at", buckets=buckets, compact_every=compact_every)
    store(arriving, store.segments.last_tag())
    return store.state().where(in_range)


def load_pay_sheet(spark: SparkSession, base_dir: str, root: str,
                   strip_dots_everywhere: bool = True) -> DataFrame:
    """Write the typed pay table and its quarantine; return the typed rows."""
    typed, quarantine = typed_pay_sheet(read_table(spark, base_dir, "pay_records"),
                                        strip_dots_everywhere)
    kind = "pay_sheet" if strip_dots_everywhere else "pay_sheet_numeric_only"
    version = write_tables(spark, VersionedFolder(spark, f"{root}/{kind}/{source_key(base_dir)}"),
                           {"typed": typed, "quarantine": quarantine})
    return spark.read.schema(typed.schema).parquet(f"{version.path}/typed")


def load_roster_grid(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Write every roster row as 42 long grid rows; return the written table."""
    grid = roster_grid_rows(read_table(spark, base_dir, "rosters"))
    table = VersionedTable(spark, f"{root}/roster_grid/{source_key(base_dir)}")
    table.write(grid)
    return table.read(grid.schema)
