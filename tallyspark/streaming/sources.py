"""Streaming readers of the landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.schemas import SCHEMAS
from tallyspark.sources.store import _fs, source_state
from tallyspark.sources.tables import table_path


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def landing(spark: SparkSession, base_dir: str, name: str) -> str:
    """Name of what has landed: a single file written again is a new landing, a folder only gains files."""
    path = table_path(base_dir, name)
    return "folder" if _is_folder(spark, path) else source_state(spark, [path])


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The export ``name`` as a file stream with its fixed schema.

    A landed table is either a folder of Parquet files (new files are new
    arrivals) or a single file; for a single file the stream watches the
    parent folder with a file-name filter.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir.rstrip("/"))
