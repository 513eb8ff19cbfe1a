"""Helpers for tables of texts: a worker's memory, bounded slices, and finding a decided row again by id and text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.llm.scratch import written

TEXT_BYTES = 8 << 20
remembered: list[dict] = []  # what this worker keeps from task to task, only to save time


def free_memory() -> None:
    """Forget what this worker has remembered and return unused memory to the system."""
    for words in remembered:
        words.clear()
    pa.default_memory_pool().release_unused()


def leaving_no_memory(step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``step`` over a task's batches, with memory freed before and after it.

    Spark uses Python workers again for later tasks of other operators, so what
    one leaves behind would add to the memory of all that follow.
    """
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        yield from step(rows)
        free_memory()

    return run


def text_slices(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices with about TEXT_BYTES in their ``text`` column, which bounds a worker's memory."""
    for batch in rows:
        part = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def text_key(text: Column) -> Column:
    """64-bit hash of the whole text, null as empty; with the id it names a row."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_rows(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that ``decisions`` (doc_id, text_key, kept) keeps.

    Null ids match null ids.  Of rows equal in id and text, one stays if any is kept.
    """
    wanted = written(decisions.groupBy(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_text"))
                     .agg(F.count("*").alias("_rows"), F.max("kept").alias("_kept")).where("_kept"), "kept")
    keyed = docs.withColumn("_text_key", text_key(F.col(text_col)))
    match = keyed[id_col].eqNullSafe(wanted["_kept_id"]) & (keyed["_text_key"] == wanted["_kept_text"])
    repeated = wanted.where("_rows > 1")
    if repeated.isEmpty():
        return keyed.join(wanted, match, "left_semi").drop("_text_key")
    return (keyed.join(wanted.where("_rows = 1"), match, "left_semi")
            .union(keyed.join(repeated, match, "left_semi").dropDuplicates([id_col, "_text_key"])).drop("_text_key"))
