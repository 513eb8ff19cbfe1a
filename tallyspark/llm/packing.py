"""Packing token sequences: shortest pack first, over the length histogram.

Documents become pieces of at most one sequence.  Only the histogram of piece
lengths, at most ``capacity`` numbers, goes to the driver.  There lengths are
placed longest first, each time into the sequences that are shortest so far;
sequences with the same content pattern are handled as one counted run.  The
plan says for every length which ranks go where, and each piece finds its
place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tallyspark.llm.scratch import written
from tallyspark.llm.tokens import as_uint32, encoder, id_and_text, token_batches

#: Columns of a plan: pieces of ``length`` with ranks from ``rank`` on, ``count`` of them, put their ids
#: ``start`` to ``start + size`` at ``offset`` of the sequences from ``sequence`` on.
SLOT = ("length", "rank", "count", "start", "size", "sequence", "offset")


def plan_packing(histogram: dict[int, int], capacity: int, spare: float = 0.001) -> np.ndarray:
    """Slots (see SLOT) that hold every piece of the histogram {length: count} exactly once.

    There are ``spare`` more sequences than the ids fill.  A piece that fits
    in no sequence is cut: its head fills the shortest one and the rest waits
    among the shorter lengths.  The plan's size depends on the histogram, not
    on the number of pieces.
    """
    total = sum(length * count for length, count in histogram.items())
    sequences = max(math.ceil(total * (1 + spare) / capacity), math.ceil(total / capacity))
    runs = {length: [(length, 0, count, 0)] for length, count in histogram.items() if count}
    open_runs = [(0, 0, sequences)]  # tokens so far, first sequence, number of sequences
    lengths = [-length for length in runs]
    heapq.heapify(lengths)
    slots = []
    while lengths:
        size = -heapq.heappop(lengths)
        for length, rank, count, start in runs.pop(size):
            while count:
                used, sequence, width = heapq.heappop(open_runs)
                placed, part = min(count, width), min(size, capacity - used)
                slots.append((length, rank, placed, start, part, sequence, used))
                if part < size:
                    rest = size - part
                    if rest not in runs:
                        runs[rest] = []
                        heapq.heappush(lengths, -rest)
                    runs[rest].append((length, rank, placed, start + part))
                if used + part < capacity:
                    heapq.heappush(open_runs, (used + part, sequence, placed))
                if placed < width:
                    heapq.heappush(open_runs, (used, sequence + placed, width - placed))
                rank, count = rank + placed, count - placed
    return np.array(sorted(slots), dtype=np.int64).reshape(-1, len(SLOT))


def _pieces(texts: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_type: np.dtype) -> DataFrame:
    """The texts' ids in rows of at most ``capacity`` ids, with their rank among the task's pieces of the same length."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, step = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64), capacity * id_type.itemsize
        for batch in token_batches(rows, tokenizer_path, end_id):
            out = {name: [] for name in ("doc", "start", "length", "doc_tokens", "rank", "ids")}
            for row, ids in enumerate(batch.column("ids")):
                ids = ids.as_py()
                for at in range(0, len(ids), step):
                    part = ids[at:at + step]
                    length = len(part) // id_type.itemsize
                    for name, value in zip(out, (row, at // id_type.itemsize, length, len(ids) // id_type.itemsize, seen[length], part)):
                        out[name].append(value)
                    seen[length] += 1
            doc = batch.column("doc_id").take(pa.array(out.pop("doc"), pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), task)), doc, *[pa.array(out[c], pa.int64()) for c in ("start", "length", "doc_tokens", "rank")],
                 pa.array(out["ids"], pa.binary())], ["task", "doc_id", "start", "length", "doc_tokens", "rank", "ids"])

    return texts.mapInArrow(batches, f"task long, doc_id {kind}, start long, length long, doc_tokens long, rank long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096, spare: float = 0.001,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids, ids_crc32.

    ``ids`` are packed little-endian (two bytes while the vocabulary fits);
    pieces of one sequence lie side by side from offset 0.  Null text counts as
    empty and gives one piece with ``end_id``; repeated rows are packed each;
    an empty table gives an empty result.
    """
    id_type = encoder(tokenizer_path).id_type
    pieces = written(_pieces(id_and_text(docs, id_col, text_col), tokenizer_path, end_id, capacity, id_type), "pieces")
    counts = written(pieces.groupBy("length", "task").agg(F.count("*").alias("count")), "lengths")
    histogram = {r.length: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(plan_packing(histogram, capacity, spare))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = (pieces.join(firsts, ["length", "task"])
              .select("doc_id", "start", "length", "doc_tokens", (F.col("first") + F.col("rank")).alias("rank"), "ids"))
    kind = ranked.schema["doc_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = plan.value
        bounds = np.searchsorted(slots[:, 0], np.arange(capacity + 2))
        for batch in rows:
            out = {name: [] for name in ("row", "start", "length", "sequence", "offset", "ids", "crc")}
            columns = [batch.column(c).to_numpy() for c in ("start", "length", "rank")]
            for row, (start, length, rank, ids) in enumerate(zip(*columns, batch.column("ids"))):
                ids, own = ids.as_py(), slots[bounds[length]:bounds[length + 1]]
                # A piece's parts start at the same rank or earlier, so those that reach its rank hold it.
                last = np.searchsorted(own[:, 1], rank, side="right")
                for _, first, _, at, size, sequence, offset in own[:last][own[:last, 1] + own[:last, 2] > rank]:
                    part = ids[at * id_type.itemsize:(at + size) * id_type.itemsize]
                    for name, value in zip(out, (row, start + at, size, sequence + rank - first, offset, part,
                                                 zlib.crc32(as_uint32(part, id_type).tobytes()))):
                        out[name].append(value)
            row = pa.array(out["row"], pa.int64())
            longs = {c: pa.array(out[c], pa.int64()) for c in ("start", "length", "sequence", "offset", "crc")}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(row), longs["start"], longs["length"], batch.column("doc_tokens").take(row),
                 longs["sequence"], longs["offset"], pa.array(out["ids"], pa.binary()), longs["crc"]],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "ids_crc32"])

    return ranked.mapInArrow(batches, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                      "offset long, ids binary, ids_crc32 long")
