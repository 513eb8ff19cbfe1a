"""A count-min sketch of 64-bit keys: it may count too much, never too little, and has a fixed size.

Every key has one counter in each of several rows of counters; the smallest of
them is its estimate.  Each task counts its keys in a sketch of its own; these
are added up block by block, so no task holds more than one sketch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Odd multipliers, one a row: the top bits of a product tell the counter.
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]
BLOCK = 1 << 16
MOST = 255  # counters stop here


@dataclass(frozen=True)
class Sketch:
    """Size of a sketch: ``rows`` (up to four) of 2**``width_bits`` counters (at least one block of 2**16)."""

    rows: int = 3
    width_bits: int = 24

    def counters(self, keys: np.ndarray) -> np.ndarray:
        """The counter of each key in each row, as a place in all rows laid end to end."""
        hashed = [(keys.view(np.uint64) * m) >> np.uint64(64 - self.width_bits) for m in MULTIPLIERS[:self.rows]]
        return np.stack(hashed).astype(np.int64) + (np.arange(self.rows) << self.width_bits)[:, None]

    def merged(self, table: DataFrame, column: str) -> DataFrame:
        """(block, counts): the counters of all keys in an array column, in blocks of 2**16; blocks of zeros are left out."""

        def counted(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.rows << self.width_bits, dtype=np.uint8)
            for batch in rows:
                found, n = np.unique(self.counters(batch.column(0).flatten().to_numpy()), return_counts=True)
                counts[found] = np.minimum(counts[found] + n, MOST)
            for block in np.flatnonzero(counts.reshape(-1, BLOCK).any(axis=1)).tolist():
                yield _block(block, counts[block * BLOCK:(block + 1) * BLOCK])

        def added(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in rows:
                for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts")):
                    total = sums.setdefault(block, np.zeros(BLOCK, dtype=np.uint8))
                    more = np.frombuffer(pa.decompress(packed.as_py(), BLOCK, "zstd"), np.uint8)
                    total += np.minimum(more, MOST - total)
            for block, total in sums.items():
                yield _block(block, total)

        return (table.select(column).mapInArrow(counted, "block long, counts binary").repartition("block")
                .mapInArrow(added, "block long, counts binary"))

    def repeated(self, table: DataFrame, column: str) -> np.ndarray:
        """One bit per counter: whether it counts more than one key.  This is what readers need, and all that is collected."""

        def over_one(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rows:
                for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts")):
                    bits = np.packbits(np.frombuffer(pa.decompress(packed.as_py(), BLOCK, "zstd"), np.uint8) > 1)
                    if bits.any():
                        yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([bits.tobytes()])], ["block", "bits"])

        bits = np.zeros((self.rows << self.width_bits) // 8, dtype=np.uint8)
        for row in self.merged(table, column).mapInArrow(over_one, "block long, bits binary").toLocalIterator():
            bits[row.block * BLOCK // 8:(row.block + 1) * BLOCK // 8] = np.frombuffer(row.bits, np.uint8)
        return bits

    def may_repeat(self, keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Whether the estimate of each key is above one, by the bits of :meth:`repeated`."""
        places = self.counters(keys)
        return (bits[places >> 3] >> (7 - (places & 7)) & 1).all(axis=0)


def _block(block: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([pa.compress(counts.tobytes(), "zstd", asbytes=True)])], ["block", "counts"])
