"""Fill-in-the-middle texts: the middle of a text moves behind its two ends.

Texts are cut between code points.  The UTF-8 bytes of a batch are read as
64-bit words; arithmetic on a whole word marks the bytes that end a code point,
and counts of the marks find the word of any code point and its byte within.
No text is decoded and no character is looked at by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.llm.rows import text_slices

MARKS = ("<P>", "<S>", "<M>")  # stand before the prefix, the suffix and the middle
EACH_BYTE = np.uint64(0x0101010101010101)
TOP_BITS = np.uint64(0x8080808080808080)
ONE, SIX, SEVEN, BYTE = (np.uint64(n) for n in (1, 6, 7, 8))


class CodePoints:
    """Places of code points in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, dtype="<u8")
        words.view(np.uint8)[:len(data)] = data
        # A byte continues a code point if its upper two bits are 1 and 0; a byte ends one if the next does not continue it.
        begins = ~(words >> SEVEN & ~(words >> SIX)) & EACH_BYTE
        self.ends = begins[:-1] >> BYTE | begins[1:] << np.uint64(56)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count(self, places: np.ndarray) -> np.ndarray:
        """How many code points end before each byte place."""
        word, byte = places // 8, (places % 8).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.ends[word] & (ONE << byte * BYTE) - ONE)

    def place(self, counts: np.ndarray) -> np.ndarray:
        """The byte place after so many code points."""
        word = np.maximum(np.searchsorted(self.before, counts) - 1, 0)
        rest = (counts - self.before[word]).astype(np.uint64)
        up_to = self.ends[word] * EACH_BYTE  # each byte: the marks up to and with it
        reached = np.bitwise_count(((up_to | TOP_BITS) - rest * EACH_BYTE) & TOP_BITS)
        return np.where(counts > 0, word * 8 + 9 - reached, 0)


def _draws(doc_id: Column, seed: str) -> list[Column]:
    """Four random numbers below 2**32 that depend only on the id and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _rearranged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(rows):
        text = batch.column("text")
        edges = np.frombuffer(text.buffers()[1], np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
        points, edges = CodePoints(data), edges - edges[0]
        first = points.count(edges[:-1])
        size = points.count(edges[1:]) - first
        cuts = np.sort(np.stack([batch.column(c).to_numpy() % (size + 1) for c in ("one", "two")]), axis=0)
        packed, output = memoryview(data), []
        for form, a, b, c, d in zip(batch.column("form").to_pylist(), edges[:-1].tolist(), *points.place(first + cuts).tolist(), edges[1:].tolist()):
            prefix, middle, suffix = (b"<P>", packed[a:b]), (b"<M>", packed[b:c]), (b"<S>", packed[c:d])
            order = {"psm": (*prefix, *suffix, *middle), "spm": (*suffix, *prefix, *middle)}.get(form, (packed[a:d],))
            output.append(b"".join(order))
        moved = pa.array([f != "plain" for f in batch.column("form").to_pylist()])
        chars = [pa.array(np.where(moved, v, 0), mask=~np.array(moved, dtype=bool)) for v in (cuts[0], cuts[1] - cuts[0])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size), batch.column("form"), *chars, pa.array(output, pa.binary()).cast(pa.string())],
                                         ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first_percent: int = 20, seed: str = "1",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n (code points), form, prefix_chars, middle_chars, output.

    ``percent`` of the documents get their middle moved behind prefix and
    suffix, of these ``suffix_first_percent`` with the suffix first (form
    ``spm``, else ``psm``); the rest stays as it is (``plain``, lengths null),
    as do null texts, which count as empty, empty ones, and texts that hold one
    of the marks.  Both cuts fall on any place of the text alike.  All choices
    follow from id and seed, so equal ids are cut at equal draws; a null id
    draws like an empty one.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    one, two, three, four = _draws(F.col(id_col), seed)
    plain = (text == "") | (three % 100 >= percent)
    for mark in MARKS:
        plain = plain | text.contains(mark)
    form = F.when(plain, "plain").when(four % 100 < suffix_first_percent, "spm").otherwise("psm")
    picked = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(_rearranged, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` of."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
