"""Token files coded by a static range asymmetric numeral system (rANS).

One frequency table serves all files.  Whole documents in id order fill
blocks; a block's ids are dealt to interleaved lanes, each with its own coder
state, which numpy advances together.  Blocks decode independently, and within
a block every checkpoint holds the lane states and the place in the stream, so
several readers can share one block.  Each stretch between checkpoints has a
CRC-32.  Blocks are rows of a Parquet table, written by Spark's committer: a
lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyspark.llm.scratch import discard, written
from tallyspark.llm.tokens import encoder, tokenized

SCALE_BITS = 20
LOWEST_STATE = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 2048
STEPS_PER_CHECKPOINT = 128
BLOCK_TOKENS = 1 << 20


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to 2**SCALE_BITS, at least 1 for every id that occurs."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), dtype=np.uint64)
    scaled = np.where(counts > 0, np.maximum(1, counts * (size / total)).astype(np.int64), 0)
    while (extra := int(scaled.sum()) - size) != 0:
        if extra < 0:
            scaled[scaled.argmax()] -= extra
        else:  # take from the frequent ids, in proportion
            spare = np.where(scaled > 1, scaled - 1, 0)
            cut = np.minimum(spare, np.ceil(spare * (extra / spare.sum())).astype(np.int64))
            order = np.argsort(-cut, kind="stable")
            over = np.maximum(0, np.cumsum(cut[order]) - extra)
            cut[order] = np.maximum(0, cut[order] - over)
            scaled -= cut
    return scaled.astype(np.uint64)


class Coder:
    """Encodes and decodes id arrays with one frequency table (ids below len(frequencies))."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.by_slot = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))

    def encode(self, ids: np.ndarray) -> dict:
        """Stream words, lane states and stream places at the checkpoints, and a CRC-32 for each stretch."""
        lanes = max(1, min(LANES, len(ids)))
        steps = -(-len(ids) // lanes)
        state = np.full(lanes, LOWEST_STATE, dtype=np.uint64)
        chunks, states = [], []
        for step in range(steps - 1, -1, -1):
            part = ids[step * lanes:(step + 1) * lanes]
            own, width = state[:len(part)], self.frequency[part]
            full = own >= width << np.uint64(63 - SCALE_BITS)
            chunks.append((own[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            own = np.where(full, own >> WORD, own)
            high, low = np.divmod(own, width)
            state[:len(part)] = (high << np.uint64(SCALE_BITS)) + low + self.start[part]
            if step % STEPS_PER_CHECKPOINT == 0:
                states.append(state.astype("<u8").tobytes())
        chunks.reverse()
        places = np.concatenate([[0], np.cumsum([len(c) for c in chunks])]).astype(np.int64)
        stretch = lanes * STEPS_PER_CHECKPOINT
        return {"lanes": lanes, "states": states[::-1], "places": places[:-1:STEPS_PER_CHECKPOINT].tolist(),
                "checksums": [zlib.crc32(ids[i:i + stretch].astype("<u4").tobytes()) for i in range(0, len(ids), stretch)],
                "stream": b"".join(c.tobytes() for c in chunks)}

    def decode(self, block: dict, n_tokens: int, checkpoint: int) -> np.ndarray:
        """The ids between one checkpoint and the next; raises ValueError if they are damaged."""
        lanes, stream = block["lanes"], np.frombuffer(block["stream"], dtype="<u4")
        state, at = np.frombuffer(block["states"][checkpoint], dtype="<u8").astype(np.uint64), block["places"][checkpoint]
        first = checkpoint * STEPS_PER_CHECKPOINT * lanes
        ids = np.empty(min(n_tokens - first, STEPS_PER_CHECKPOINT * lanes), dtype="<u4")
        for done in range(0, len(ids), lanes):
            own = state[:len(ids) - done]
            slot = own & np.uint64((1 << SCALE_BITS) - 1)
            part = self.by_slot[slot]
            own = self.frequency[part] * (own >> np.uint64(SCALE_BITS)) + slot - self.start[part]
            low = np.flatnonzero(own < LOWEST_STATE)
            own[low] = own[low] << WORD | stream[at:at + len(low)]
            at += len(low)
            ids[done:done + lanes], state[:len(own)] = part, own
        if zlib.crc32(ids.tobytes()) != block["checksums"][checkpoint]:
            raise ValueError(f"damaged token block at checkpoint {checkpoint}")
        return ids


BLOCK_SCHEMA = ("task long, block long, n_tokens long, doc_ids array<{0}>, lengths array<long>, lanes int, "
                "states array<binary>, places array<long>, checksums array<long>, stream binary")


def _id_counts(tokens: DataFrame, id_type: np.dtype, size: int) -> np.ndarray:
    """How often each id occurs; each task sends at most one row per id of the vocabulary."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in rows:
            ids = batch.column("ids")
            total += np.bincount(np.frombuffer(b"".join(ids.to_pylist()), dtype=id_type), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(size, dtype=np.int64)
    for row in tokens.select("ids").mapInArrow(batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of every document, ``end_id`` last, in ascending id order to ``path``.

    ``path``/frequencies holds the shared table, ``path``/blocks the blocks.
    Null text is just ``end_id``; a null id comes first; rows with one id lie
    side by side; an empty table gives a readable file without documents.
    """
    spark = docs.sparkSession
    own = encoder(tokenizer_path)
    size, id_type = own.tokenizer.get_vocab_size(), own.id_type
    tokens = written(tokenized(docs, tokenizer_path, end_id, id_col, text_col), "tokens")
    frequencies = scaled_frequencies(_id_counts(tokens, id_type, size))
    used = np.flatnonzero(frequencies)
    spark.createDataFrame([(int(i), int(frequencies[i])) for i in used], "id long, frequency long").coalesce(1) \
        .write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(frequencies)
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = Coder(shared.value), TaskContext.get().partitionId()
        doc_type, number, held, docs_held = None, 0, [], []

        def block() -> pa.RecordBatch:
            lengths = [len(x) for x in held]
            coded = coder.encode(np.concatenate(held))
            values = [task, number, sum(lengths), docs_held, lengths, *coded.values()]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(doc_type), pa.list_(pa.int64()), pa.int32(),
                     pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["task", "block", "n_tokens", "doc_ids", "lengths", *coded]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        filled = 0
        for batch in rows:
            doc_type = batch.column("doc_id").type
            for doc, ids in zip(batch.column("doc_id"), batch.column("ids")):
                held.append(np.frombuffer(ids.as_py(), dtype=id_type))
                docs_held.append(doc.as_py())
                filled += len(held[-1])
                if filled >= BLOCK_TOKENS:
                    yield block()
                    number, held, docs_held, filled = number + 1, [], [], 0
        if held:
            yield block()

    in_order = tokens.repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id", "ids")
    in_order.mapInArrow(blocks, BLOCK_SCHEMA.format(kind)).write.option("compression", "uncompressed").parquet(f"{path}/blocks")
    discard(tokens)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids (packed unsigned 32-bit), ids_crc32."""
    table = spark.read.parquet(f"{path}/frequencies").collect()
    frequencies = np.zeros(max([r.id for r in table], default=0) + 1, dtype=np.uint64)
    for row in table:
        frequencies[row.id] = row.frequency
    shared = spark.sparkContext.broadcast(frequencies)
    stored = spark.read.parquet(f"{path}/blocks")
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = stored.groupBy("task").agg(F.sum("n_tokens").alias("n")) \
        .select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("task_start"))
    within = Window.partitionBy("task").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("task", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("block_start")) \
        .join(tasks, "task").select("task", "block", (F.col("task_start") + F.col("block_start")).alias("first"))

    def documents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in rows:
            for row in range(batch.num_rows):
                block = {c: batch.column(c)[row].as_py() for c in ("n_tokens", "lengths", "lanes", "states", "places", "checksums", "stream", "first")}
                ids = np.concatenate([coder.decode(block, block["n_tokens"], i) for i in range(len(block["states"]))])
                ends = np.cumsum(block["lengths"])
                packed = [ids[e - n:e].tobytes() for e, n in zip(ends, block["lengths"])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(ends - block["lengths"] + block["first"]), pa.array(block["lengths"], pa.int64()),
                     pa.array(packed, pa.binary()), pa.array([zlib.crc32(p) for p in packed], pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])

    return stored.join(starts, ["task", "block"]).mapInArrow(
        documents, f"doc_id {kind}, start long, n_tokens long, ids binary, ids_crc32 long")
