"""Staff ids missing from the hand-kept sheets, filled in by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import normal_name
from tallyspark.sources.store import VersionedFolder, write_tables
from tallyspark.sources.tables import Sources

SHEETS = ("pay_records", "rosters")


def repaired_sheets(src: Sources) -> tuple[dict[str, DataFrame], DataFrame]:
    """The sheets with ids filled in, and the report: source, name, sheet_rows, candidates, staff_id.

    A row without an id takes that of the only staff member of its name; the
    report lists all such names, also those that fit nobody or several.
    Placeholder pay rows (without a teacher code) stay as they are.
    """
    people = src.staff.select(normal_name(F.col("fullname")).alias("name"), "id").where("name <> ''") \
        .groupBy("name").agg(F.count_distinct("id").alias("candidates"), F.min("id").alias("_only"))
    people = people.select("name", "candidates", F.when(F.col("candidates") == 1, F.col("_only")).alias("staff_id"))
    sheets, reports = {}, []
    for sheet in SHEETS:
        rows = src.raw(sheet)
        missing = F.col("id_gg").isNull() & F.col("ho_va_ten").isNotNull()
        if sheet == "pay_records":
            missing &= F.coalesce(F.col("ma_giao_vien") != "", F.lit(False))
        nameless = rows.where(missing).withColumn("name", normal_name(F.col("ho_va_ten"))).join(people, "name", "left")
        sheets[sheet] = rows.where(~missing).unionByName(nameless.withColumn("id_gg", F.col("staff_id")).select(*rows.columns))
        reports.append(nameless.groupBy("name").agg(
            F.count(F.lit(1)).alias("sheet_rows"), F.coalesce(F.max("candidates"), F.lit(0)).alias("candidates"),
            F.max("staff_id").alias("staff_id")).select(F.lit(sheet).alias("source"), "name", "sheet_rows", "candidates", "staff_id"))
    return sheets, reports[0].unionByName(reports[1])


def repair_staff_ids(src: Sources, path: str) -> DataFrame:
    """Write the repaired pay sheet and roster with their report under ``path``; return the report."""
    sheets, report = repaired_sheets(src)
    version = write_tables(src.spark, VersionedFolder(src.spark, path), {**sheets, "report": report})
    return src.spark.read.schema(report.schema).parquet(f"{version.path}/report")
