"""Intermediate tables in the folder that the driver and all executors share.

Multi-pass operators write what later passes need as Parquet under
``spark.checkpoint.dir``: a lost executor then costs a re-read, not a
recomputation, and every later pass sees the same rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_own: set[str] = set()  # folders written by this process
_made: ContextVar[list[DataFrame] | None] = ContextVar("made", default=None)  # tables written since settled() began


def shared_folder(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a fresh temporary one only in local mode without that setting."""
    folder = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
              or spark.sparkContext.getCheckpointDir())
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared folder."""
    return f"{shared_folder(spark)}/llm-tables/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the table read back from the shared folder."""
    spark = df.sparkSession
    path = new_path(spark, name)
    # The newer page format stores sorted numbers as small differences.
    df.write.option("compression", "zstd").option("parquet.writer.version", "v2").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.scratch_path = path
    _own.add(path)
    if _made.get() is not None:
        _made.get().append(table)
    return table


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns, then delete the intermediate tables that it made."""
    made: list[DataFrame] = []
    outer = _made.set(made)
    try:
        result = written(build(), name)
    finally:
        _made.reset(outer)
    discard(*[table for table in made if table is not result])
    return result


def discard(*tables: DataFrame) -> None:
    """Delete tables made by :func:`written` in this process once nothing reads them any more."""
    for table in tables:
        path = getattr(table, "scratch_path", "")
        if path in _own:
            _own.remove(path)
            jvm = table.sparkSession.sparkContext._jvm
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
