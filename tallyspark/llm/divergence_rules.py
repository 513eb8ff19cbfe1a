"""Quality rules: repetition limits and divergence from the language's usual text.

Each document is reduced to small histograms, of character classes and of its
language's most common words.  The references are the sums of these histograms
over all documents of the language that pass the base rules.  A document is
rejected when the Jensen-Shannon distance to its reference is too large; very
short texts are not judged by it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.llm.scratch import written

SYMBOLS = b"#*$%&|<>"
# The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he i this are or his from at which but have an they",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec on aux son",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más o pero sus le ha me si sin",
}
# Lower case, upper case, digits, sentence marks, other ASCII, and bytes of other characters.
CLASSES = np.array([5 if b > 127 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
                    else 3 if chr(b) in ".,;:!?'\"()-" else 4 for b in range(256)])
RARE_VOCABULARY = 2_000_000  # below it, three word codes fit one 63-bit number


def repeated_words(codes: np.ndarray, distinct: int) -> int:
    """Words in three-word windows that occur at least twice."""
    if len(codes) < 3:
        return 0
    pairs, last = codes[:-2] * distinct + codes[1:-1], codes[2:]
    if distinct >= RARE_VOCABULARY:
        pairs = np.unique(pairs, return_inverse=True)[1]
    order = np.argsort(windows := pairs * distinct + last, kind="stable")
    same = np.diff(windows[order]) == 0
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        covered[shift:len(codes) - 2 + shift] |= twice
    return int(covered.sum())


def measures(text: bytes, common: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), character classes, common words (last: all others)."""
    words = text.split()
    joined = b"".join(words)
    codes_of = dict.fromkeys(words)
    codes_of = dict(zip(codes_of, range(len(codes_of))))
    codes = np.fromiter(map(codes_of.__getitem__, words), dtype=np.int64, count=len(words))
    lines = [line for line in text.split(b"\n") if line.strip()]
    of_byte = np.bincount(np.frombuffer(joined, dtype=np.uint8), minlength=256)
    of_word = np.bincount(codes, minlength=1)
    usual = [int(of_word[codes_of[w]]) if w in codes_of else 0 for w in common]
    return ([len(words), len(joined) - int(of_byte[128:192].sum()), int(of_byte[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
             repeated_words(codes, len(codes_of))],
            np.bincount(CLASSES, weights=of_byte, minlength=6).astype(np.int64).tolist(), [*usual, len(words) - sum(usual)])


def _measured(texts: DataFrame, common_words: dict[str, str]) -> DataFrame:
    kind = texts.schema["doc_id"].dataType.simpleString()
    common = {lang: words.encode().split() for lang, words in common_words.items()}

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [measures(text.as_py() or b"", common.get(lang, []))
                     for text, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang").to_pylist())]
            base, classes, usual = zip(*found) if found else ((), (), ())
            counts = np.array(base, dtype=np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *[pa.array(c) for c in counts.T],
                 pa.array(classes, pa.list_(pa.int64())), pa.array(usual, pa.list_(pa.int64()))],
                ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "usual"])

    return texts.mapInArrow(batches, f"doc_id {kind}, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                     "n_repeat_words long, classes array<long>, usual array<long>")


def js_distance(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of equal length; null if either is empty."""
    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.when(total > 0, F.transform(counts, lambda x: x / total))

    def part(x: Column, y: Column) -> Column:  # of the divergence of x from the middle of x and y
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(shares(own), shares(reference), lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.abs(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)) / 2)


def judge_by_rules(docs: DataFrame, max_class_distance: float = 0.25, max_word_distance: float = 0.45, min_words: int = 50,
                   common_words: dict[str, str] = COMMON_WORDS, id_col: str = "doc_id", text_col: str = "text",
                   lang_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, the five counts, base_failed, kept, class_distance, word_distance.

    ``base_failed``: under ``min_words`` words, or more than half of them in
    repeated three-word windows.  Others are kept while both distances stay
    within their limits.  Null text has no words; a null language is one of
    its own; languages without listed words are judged by characters alone.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = written(_measured(texts, common_words).withColumn("base_failed", failed), "measures")
    longest = max([len(w.split()) for w in common_words.values()], default=0) + 1

    def total(column: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(column, F.lit(i))), F.lit(0)) for i in range(size)])

    usual = rows.where(~F.col("base_failed")).groupBy("lang").agg(
        total("classes", 6).alias("all_classes"), total("usual", longest).alias("all_usual"))
    judged = (rows.join(written(usual, "references"), "lang", "left")
              .withColumn("class_distance", js_distance(F.col("classes"), F.col("all_classes")))
              .withColumn("word_distance", js_distance(F.col("usual"), F.slice("all_usual", F.lit(1), F.size("usual")))))
    near = ((F.coalesce("class_distance", F.lit(0.0)) <= max_class_distance)
            & (F.coalesce("word_distance", F.lit(0.0)) <= max_word_distance))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & near).alias("kept"), "class_distance", "word_distance")
