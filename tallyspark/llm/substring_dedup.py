"""Removal of passages that repeat anywhere in a corpus, with a count-min prefilter.

Every window of consecutive words has a representative: the smallest hash
among its short word runs.  Neighbouring windows share it, so a text has few.
Each task counts the representatives of its texts in a count-min sketch; the
merged sketches never underestimate how often a window occurs.  Only windows
whose estimate is above one go on, and are grouped exactly: first by their
representative, then by a 96-bit digest of all their words.

The sketch has a fixed size.  A corpus too large for it lets more windows
through to the exact grouping, which joins do and which loses none either way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.count_min import Sketch
from tallyspark.llm.rows import text_key
from tallyspark.llm.scratch import written

RUN_WORDS = 8
CELL_BITS = 48
WINDOWS_AT_ONCE = 1 << 20
_M = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
EMPTY_ROWS = np.zeros(0, dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of two neighbouring word runs as one hash."""
    mixed = left * _M[seed] + (right ^ (right >> np.uint64(31))) * _M[seed + 1]
    return mixed ^ (mixed >> np.uint64(29))


def rolling(words: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, by doubling."""
    if len(words) < size:
        return EMPTY_ROWS
    done, length, power, span = None, 0, words, 1
    while size:
        if size & 1:
            if done is None:
                done, length = power, span
            else:
                n = len(words) - length - span + 1
                done, length = _joined(done[:n], power[length:length + n], seed), length + span
        size >>= 1
        if size:
            power, span = _joined(power[:-span], power[span:], seed), span * 2
    return done


def _sliding_least(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """Least (or greatest) value of every ``size`` neighbours."""
    span = 1
    while span * 2 <= size:
        values, span = pick(values[:-span], values[span:]), span * 2
    return pick(values[:len(values) - (size - span)], values[size - span:]) if size > span else values


def representatives(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sketch cell of each window's representative, and the cells of all places that represent a window."""
    if len(words) < window:
        return EMPTY_ROWS, EMPTY_ROWS
    run = min(RUN_WORDS, window)
    runs = rolling(words, run) >> np.uint64(64 - CELL_BITS)
    least = _sliding_least(runs, window - run + 1)
    around = np.concatenate([np.zeros(window - run, np.uint64), least, np.zeros(window - run, np.uint64)])
    return least, runs[_sliding_least(around, window - run + 1, np.maximum) == runs]


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _surveyed(docs: DataFrame, window: int) -> DataFrame:
    """Per document: its words' number and digest, and its sketch cells."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts, digests, cells = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").split()
                counts.append(len(words))
                digests.append(_sha256(words))
                cells.append(representatives(_word_hashes(words), window)[1].view(np.int64) if len(words) >= window else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(counts, pa.int64()), pa.array(digests),
                 pa.array(cells, pa.list_(pa.int64()))], ["doc_id", "row_key", "n_words", "words_sha256", "cells"])

    return docs.mapInArrow(batches, f"doc_id {kind}, row_key long, n_words long, words_sha256 string, cells array<long>")


def _maybe_repeated(groups: DataFrame, sketch: Sketch) -> DataFrame:
    """(row_key, cell) for the cells that the merged sketch counts more than once."""
    bits = groups.sparkSession.sparkContext.broadcast(sketch.repeated(groups, "cells"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            cells = batch.column("cells")
            values = cells.flatten().to_numpy()
            stays = sketch.may_repeat(values, bits.value)
            keys = np.repeat(batch.column("row_key").to_numpy(), cells.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys[stays]), pa.array(values[stays])], ["row_key", "cell"])

    return groups.select("row_key", "cells").mapInArrow(batches, "row_key long, cell long")


def _as_batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["row_key", "place", "digest", "more"])


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Digest and place of the windows that the merged sketch counts more than once."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found, held = [], 0
            for key, text, hot in zip(batch.column("row_key"), batch.column("text").cast(pa.binary()), batch.column("hot")):
                words = _word_hashes((text.as_py() or b"").split())
                least = representatives(words, window)[0].view(np.int64)
                at = np.flatnonzero(np.isin(least, hot.values.to_numpy()))
                found.append((np.full(len(at), key.as_py()), at.astype(np.int32), rolling(words, window, 1)[at].view(np.int64),
                              (rolling(words, window, 2)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)))
                held += len(at)
                if held > WINDOWS_AT_ONCE:
                    yield _as_batch(found)
                    found, held = [], 0
            if found:
                yield _as_batch(found)

    return texts.mapInArrow(batches, "row_key long, place int, digest long, more int")


def _trimmed(texts: DataFrame, window: int) -> DataFrame:
    """Each text without the words that its repeated windows cover."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            kept_texts = []
            removed = []
            for text, places in zip(batch.column("text").cast(pa.binary()), batch.column("places")):
                words = (text.as_py() or b"").split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                at = places.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                stays = np.cumsum(edges[:-1]) == 0
                kept_texts.append(b" ".join([words[i] for i in np.flatnonzero(stays)]))
                removed.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), pa.array(removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
                ["row_key", "n_removed", "kept_text"])

    return texts.mapInArrow(batches, "row_key long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, window: int = 35, sketch: Sketch = Sketch(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, kept_text.

    A word goes when a window of ``window`` words that covers it also starts
    anywhere else, the same document included.  ``kept_text`` has the words
    that stay, joined by one space; it is null where nothing or all was
    removed.  Null text has no words.  Rows with equal words are copies of
    each other: texts of at least one window lose everything.  An empty table
    gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text_key(F.col(text_col)), F.length(text_col)).alias("row_key"),
                         F.col(text_col).cast("string").alias("text"))
    survey = written(_surveyed(source, window), "survey")
    # Copies speak with one voice; what they share with other texts is still counted.
    groups = written(survey.groupBy("words_sha256").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "cells")).alias("first"))
        .select("words_sha256", "copies", "first.row_key", "first.cells"), "groups")
    cells = _maybe_repeated(groups, sketch)
    repeated = cells.groupBy("cell").agg(F.count("*").alias("estimate")).where("estimate > 1").select("cell")
    hot = cells.join(repeated, "cell").groupBy("row_key").agg(F.collect_set("cell").alias("hot"))
    # Both later readings of the texts take the same shuffle, so it is written once.
    texts = source.select("row_key", "text").repartition("row_key")
    windows = written(_windows(texts.join(hot, "row_key"), window), "windows")
    twice = windows.groupBy("digest", "more").agg(F.count("*").alias("starts")).where("starts > 1").drop("starts")
    places = (windows.join(twice, ["digest", "more"]).groupBy("row_key").agg(F.collect_set("place").alias("places")))
    alone = groups.where("copies = 1").select("row_key")
    trimmed = written(_trimmed(texts.join(places.join(alone, "row_key", "left_semi"), "row_key"), window), "trimmed")
    copied = groups.where("copies > 1").select("words_sha256", F.lit(True).alias("copied"))
    gone = F.coalesce("copied", F.lit(False)) & (F.col("n_words") >= window)
    return (survey.join(copied, "words_sha256", "left").join(trimmed, "row_key", "left")
            .select("doc_id", "n_words", F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce(F.sha2("kept_text", 256), "words_sha256")).alias("kept_sha256"),
                    "kept_text"))
