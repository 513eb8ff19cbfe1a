"""Histories: contract versions as validity intervals, and monthly branch ratios."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StructField, StructType

from tallyspark.params import FACT_SPAN, Period
from tallyspark.plans import ratios
from tallyspark.plans.lesson_days import summed
from tallyspark.plans.payroll import Payroll, central_staff_ids, central_staff_names
from tallyspark.plans.periods import PK, Periods
from tallyspark.sources.store import VersionedFolder, VersionedTable, parts_for, source_key, source_state, write_tables
from tallyspark.sources.tables import Sources, read_table, table_path


def contract_versions(contracts_raw: DataFrame) -> DataFrame:
    """One row per contract version with the interval in which it was current."""
    versions = contracts_raw.where(F.col("ketoan_id").isNotNull() & F.col("updated_at").isNotNull()) \
        .dropDuplicates(["ketoan_id", "updated_at"])
    nxt = F.lead("updated_at").over(Window.partitionBy("ketoan_id").orderBy("updated_at"))
    return versions.select(
        "ketoan_id", F.col("updated_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"), "ketoan_active", "ketoan_coso", "date_end", "deleted_at")


def write_contract_history(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    hist = contract_versions(read_table(spark, base_dir, "contracts"))
    table = VersionedTable(spark, f"{root}/contract_history/{source_key(base_dir)}")
    table.write(hist)
    return table.read(hist.schema)


def _fingerprint(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:12]


def names_key(names) -> str:
    """Tells name lists apart by content; no list (None) differs from an empty one."""
    if names is None:
        return "from staff"
    if isinstance(names, DataFrame):
        name = F.col(names.columns[0])
        return "table " + str(tuple(names.select(name.alias("n")).distinct().agg(
            F.count("*"), F.sum(F.xxhash64("n").cast("decimal(38,0)")), F.bit_xor(F.xxhash64(F.lit(1), "n"))).first()))
    return "list " + repr(sorted(set(map(str, names))))


def monthly_cost_revenue_history(spark: SparkSession, base_dir: str, root: str, exclude_names=None,
                                 shared_names=None, span: Period = FACT_SPAN,
                                 months_per_plan: int = 12) -> DataFrame:
    """Branch cost-to-revenue figures for every calendar month of ``span``.

    Months are computed ``months_per_plan`` at a time by one month-keyed plan
    (every grouping and join carries the month), and then committed month by
    month; a rerun skips months that already have a
    committed result, so a stopped run resumes where it stopped.  Results are
    stored per state of the source files and content of both name lists, so
    changed sources or lists never get older figures.  Lessons are summed by
    class, teacher and day once for all plans, and each plan reads only the
    check-ins of its own months.  That sum takes more tasks the larger the
    lesson files are, so the memory of one task does not grow with them.
    """
    return _history(spark, base_dir, f"{root}/monthly_cost_revenue", "ho_va_ten", exclude_names, shared_names, span, months_per_plan)


def monthly_cost_revenue_history_by_id(spark: SparkSession, base_dir: str, root: str, central_ids=None,
                                       span: Period = FACT_SPAN, months_per_plan: int = 12) -> DataFrame:
    """The same history with salaries split by staff id instead of name; written and resumed in the same way."""
    return _history(spark, base_dir, f"{root}/monthly_cost_revenue_by_id", "id_gg", central_ids, central_ids, span, months_per_plan)


def _history(spark: SparkSession, base_dir: str, path: str, person: str, exclude, shared, span: Period,
             months_per_plan: int) -> DataFrame:
    state = source_state(spark, [table_path(base_dir, t) for t in HISTORY_SOURCES])
    key = _fingerprint(base_dir, state, names_key(exclude), names_key(shared))
    folder = VersionedFolder(spark, f"{path}/{key}")
    months = [Period.month(y, m) for y in range(span.start.year, span.end.year + 1)
              for m in range(1, 13) if span.start <= Period.month(y, m).start <= span.end]
    done = _written_months(spark, folder)
    todo = [p for p in months if p.start not in done]
    if todo:
        src = Sources(spark, base_dir)
        parts = parts_for(spark, table_path(base_dir, "lesson_details"))
        lessons = src.during("lesson_details", Period(todo[0].start, todo[-1].end), parts)
        src = src.with_lesson_days(summed(lessons, parts).checkpoint())
        central = central_staff_ids(src) if person == "id_gg" else central_staff_names(src)
        exclude, shared = (central if given is None else given for given in (exclude, shared))
        for chunk in [todo[i:i + months_per_plan] for i in range(0, len(todo), months_per_plan)]:
            keyed = ratios.cost_revenue_ratio_by_period(Payroll(src, Periods(chunk)), exclude, shared, person) \
                .withColumnRenamed(PK, "month").checkpoint()  # a few rows a month
            for p in chunk:
                write_tables(spark, folder, {"data": keyed.where(F.col("month") == F.lit(p.start)).coalesce(1),
                                             "months": spark.createDataFrame([(p.start,)], MANIFEST).coalesce(1)})
        done = _written_months(spark, folder)
    wanted = {p.start for p in months}
    paths = sorted({f"{done[m]}/data" for m in wanted})
    return spark.read.schema(HISTORY).parquet(*paths).where(F.col("month").isin(sorted(wanted)))


HISTORY_SOURCES = ("staff", "classes", "attendance", "lesson_details", "pay_records", "rosters")
MANIFEST = StructType([StructField("month", DateType(), False)])
HISTORY = StructType([StructField("month", DateType()), StructField("lop_cn", IntegerType()),
                      StructField("fixed_salary", DoubleType()), StructField("overtime_pay", DoubleType()),
                      StructField("total_cost", DoubleType()), StructField("revenue", DoubleType()),
                      StructField("cost_revenue_pct", DoubleType())])


def _written_months(spark: SparkSession, folder: VersionedFolder) -> dict:
    """Month -> folder of the latest committed version that holds it (a small manifest read)."""
    versions = folder.committed()
    if not versions:
        return {}
    manifest = spark.read.schema(MANIFEST).parquet(*[f"{v.path}/months" for v in versions]) \
        .select("month", F.input_file_name().alias("file")).collect()
    by_number = {v.path.rsplit("/", 1)[-1]: v for v in versions}
    latest = {}
    for row in manifest:
        name = next(n for n in by_number if f"/{n}/" in row.file)
        v = by_number[name]
        if row.month not in latest or latest[row.month].number < v.number:
            latest[row.month] = v
    return {m: v.path for m, v in latest.items()}
