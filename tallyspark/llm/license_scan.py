"""Licence scan by canonical digest.

A text and a known licence are the same when they agree after normalising:
case, punctuation and spacing, copyright lines, and equivalent spellings.
Whole texts are compared through a digest of that form, so the scan is one
hash join, however long the licences are.  The texts looked up are each
document, each of its paragraphs and each of its lines.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.license_texts import known_licenses

# British and other accepted spellings, with the form that stands for them.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "analyse": "analyze", "authorise": "authorize", "authorised": "authorized",
    "favour": "favor", "honour": "honor", "modernised": "modernized", "non infringement": "noninfringement",
    "noncommercial": "non commercial", "organisation": "organization", "recognised": "recognized",
    "sub license": "sublicense", "utilisation": "utilization", "wilful": "willful", "https": "http",
}
_spelling = re.compile(r"\b(" + "|".join(SPELLINGS) + r")\b")
_copyright_line = re.compile(r"(?m)^[ \t]*(copyright\b|\(c\)|©)[^\n]*\d{4}[^\n]*$\n?")
_between_words = re.compile(r"[\W_]+")


def canonical(text: str) -> str:
    """The form in which equal licences are equal."""
    words = _between_words.sub(" ", _copyright_line.sub("", text.lower())).strip()
    return _spelling.sub(lambda m: SPELLINGS[m[0]], words)


def digest(text: str) -> bytes | None:
    """SHA-256 of the canonical form; None when nothing is left of the text."""
    form = canonical(text)
    return hashlib.sha256(form.encode("utf-8", "replace")).digest() if form else None


def _units(text: str) -> Iterator[tuple[str, int, bytes]]:
    """(unit, number, digest) of the document, then paragraphs and lines that are not the whole above them."""
    paragraphs = re.split(r"\n[ \t\r]*\n", text)
    yield "document", 0, digest(text)
    if len(paragraphs) > 1:
        yield from (("paragraph", i, digest(p)) for i, p in enumerate(paragraphs))
    if "\n" in text:
        yield from (("line", i, digest(line)) for i, line in enumerate(text.split("\n")))


def scan_licenses(docs: DataFrame, known: Sequence[tuple[str, str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per match: doc_id, unit (document, paragraph or line), number (from 0), license.

    ``known`` are (licence, text), by default those of ``license_texts``.
    Null and empty texts match nothing; repeated rows match each; a text that
    is known under several licences gives a row for each.  An empty table gives an empty result.
    """
    picked = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(row, *unit) for row, text in enumerate(batch.column("text")) for unit in _units(text.as_py() or "") if unit[2]]
            row, unit, number, key = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(unit, pa.string()), pa.array(number, pa.int32()),
                 pa.array(key, pa.binary())], ["doc_id", "unit", "number", "digest"])

    digests = docs.sparkSession.createDataFrame(sorted({(digest(text), name) for name, text in (known_licenses() if known is None else known)}), "digest binary, license string")
    return (picked.mapInArrow(batches, f"doc_id {kind}, unit string, number int, digest binary")
            .join(digests, "digest").select("doc_id", "unit", "number", "license"))
