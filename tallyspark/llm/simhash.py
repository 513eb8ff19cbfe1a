"""Near-duplicates by SimHash fingerprints, found with pigeonring filtering.

A 64-bit fingerprint is cut into a ring of segments.  If two fingerprints
differ in at most d bits, some segment starts a chain along the ring whose
first l segments differ in at most l * d / segments bits, for every l.  While
that budget is below one the segments must be equal, so fingerprints only meet
when they share such a chain start.  While it is below two, the segments that
follow differ in one bit at most, so one half of them must be equal as well:
that splits the groups of common chain starts before anything else is made of
them.  Inside a meeting group no pairs are
listed: members that are one flipped bit from a common middle are within two
bits of each other, so each links to the smallest member at that middle, and a
group costs rows in proportion to its members, however alike they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.rows import keep_rows, leaving_no_memory, text_key
from tallyspark.llm.scratch import written

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Bitwise majority of the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    words = text.lower().split()  # for bytes: A-Z, and exactly the ASCII white space
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    n = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[at:at + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text_key, fingerprint (as a signed long), one row per document; null text counts as empty."""

    @leaving_no_memory
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(x.as_py() or b"", shingle_words) for x in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"),
                                              pa.array(prints.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    picked = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(batches, f"doc_id {kind}, text_key long, fingerprint long")


def _chain_masks(segments: int, max_bits: int) -> list[tuple[int, int, int]]:
    """Per chain start: the bits that must be equal, then these with either half of the segments that may differ in one bit."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    # The longest chain prefixes whose budgets are below one bit and below two.
    equal = segments if max_bits == 0 else math.ceil(segments / max_bits) - 1
    one_off = segments - 1 if max_bits == 2 else equal
    middle = (equal + one_off) // 2

    def mask(first: int, steps: list[int]) -> int:
        parts = [(first + step) % segments for step in steps]
        bits = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in parts)
        return bits - (1 << BITS) if bits >> (BITS - 1) else bits

    same = [*range(equal)]
    return [(mask(i, same), mask(i, [*range(middle)]), mask(i, same + [*range(middle, one_off)])) for i in range(segments)]


def _meeting(chains: DataFrame) -> DataFrame:
    """The rows (fingerprint, start, mask) that equal another one of the same start in the bits of their mask."""
    keyed = chains.withColumn("chain", F.col("fingerprint").bitwiseAND(F.col("mask")))
    met = keyed.groupBy("start", "mask", "chain").agg(F.count("*").alias("members")).where("members > 1").drop("members")
    return keyed.join(met, ["start", "mask", "chain"]).select("fingerprint", "start", "mask")


def chain_members(prints: DataFrame, max_bits: int = 2, segments: int = 13) -> DataFrame:
    """(fingerprint, start, mask) of the fingerprints that share a chain within its budgets with another one."""
    masks = _chain_masks(segments, max_bits)
    members = _meeting(prints.select("fingerprint", F.posexplode(F.array(*[F.lit(m[0]) for m in masks])).alias("start", "mask")))
    if max_bits < 2:
        return members
    halves = F.array(*[F.array(F.lit(a), F.lit(b)) for _, a, b in masks])
    return _meeting(members.select("fingerprint", "start", F.explode(halves[F.col("start")]).alias("mask")))


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = 13) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``max_bits`` (at most two) of each other.

    ``prints`` has distinct longs in ``fingerprint``.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: links go through one middle fingerprint")
    members = chain_members(prints, max_bits, segments)
    flips = F.array(F.lit(0), *[F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i) for i in range(BITS)])
    middles = (members.groupBy("fingerprint").agg(F.bit_and("mask").alias("mask"))  # bits equal in every meeting
               .select("fingerprint", F.explode(F.filter(flips, lambda f: f.bitwiseAND(F.col("mask")) == 0)).alias("flip"))
               .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle")))
    if max_bits < 2:  # without a flip on one side, the middle is one of the two
        middles = middles.join(prints.select(F.col("fingerprint").alias("middle")), "middle", "left_semi")
    lowest = middles.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return (middles.join(lowest, "middle").select("a", F.col("fingerprint").alias("b")).where("a <> b").distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, segments: int = 13,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, text_key, kept.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id of all that links reach.
    One row per component is kept: the smallest doc_id (null last), then the
    smallest text_key.  Texts without words share fingerprint zero.  An empty
    table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")
    nodes = written(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), "nodes")
    roots = connected_components(near_links(nodes.select("fingerprint"), max_bits, segments), "a", "b")
    placed = written(nodes.join(roots, nodes.fingerprint == roots.node, "left")
                     .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first"), "roots")
    lowest = placed.groupBy("root").agg(F.min("first").alias("first"))
    classes = placed.select("fingerprint", "root").join(lowest, "root").select("fingerprint", "first")
    return (prints.join(classes, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id"), "text_key",
                    (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))).alias("kept")))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The rows of ``docs``, all columns, one of each component (see :func:`near_duplicates`)."""
    return keep_rows(docs, near_duplicates(docs, id_col=id_col, text_col=text_col, **settings), id_col, text_col)
