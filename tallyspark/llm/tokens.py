"""Token ids of whole texts, each distinct word encoded once.

Arrow splits a batch of texts into words and numbers the distinct ones; only
words that the worker has not met go through the tokenizer.  Most of them are
letters with or without marks behind them, and those are encoded in a row, as
one text, which costs a fraction of encoding each by itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallyspark.llm.rows import remembered, text_slices

REMEMBERED_WORDS = 1_000_000  # about 200 MB a worker
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # ASCII punctuation without the apostrophe, which can begin a token
# Latin letters, which every version of Unicode takes for letters; without the dotted I, whose lower-case form ends in a mark.
LETTERS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+"
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across ASCII white space.

    That holds for tokenizers that drop white space, like ``word_bpe_49k.json``;
    the ids of a text are then those of its words in a row.  Strings of
    special tokens inside a text become these tokens, as the library has it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}
        # The same model without the steps before it, which leave words of the letters a to z as they are.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        # Tokens that end a word tell where the next one begins, if the tokenizer marks them.
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        whole, *parts = self._alone(["Ab,.", "ab", ",."])
        # Letters and marks can be looked up apart where the tokenizer splits them and folds case.
        self.splits = bool(suffix) and whole == b"".join(parts) and self._in_a_row(self.plain, ["ab"]) == parts[:1]

    def _alone(self, words: list[str]) -> list[bytes]:
        """The ids of each word, encoded by itself."""
        return [np.array(x.ids, dtype=self.id_type).tobytes() for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _in_a_row(self, tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        """The ids of words of letters only, encoded as one text."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype=self.id_type)
        ends = (np.flatnonzero(self.closes[ids]) + 1) * self.id_type.itemsize
        if len(ends) != len(words):  # letters that the tokenizer does not know as such
            return self._alone(words)
        packed, ends = ids.tobytes(), ends.tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _remembered(self, words: list[str]) -> pa.Array:
        """The ids of distinct words, encoding those that are new."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > REMEMBERED_WORDS:
            self.words.clear()
            new = words
        latin, letters, others = [], [], []
        letters_only = re.compile(LETTERS).fullmatch
        for w in new:
            (others if not (self.splits and letters_only(w)) else latin if w.isascii() and w.islower() else letters).append(w)
        self.words.update(zip(latin, self._in_a_row(self.plain, latin)))
        self.words.update(zip(letters, self._in_a_row(self.tokenizer, letters)))
        self.words.update(zip(others, self._alone(others)))
        return pa.array([self.words[w] for w in words], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """For each text its ids and ``end_id`` as packed ``id_type`` values; null text is just ``end_id``."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        core = pc.ascii_rtrim(distinct, MARKS)
        apart = pc.and_(pc.match_substring_regex(core, f"^{LETTERS}$"), self.splits)
        core = pc.if_else(apart, pc.ascii_lower(core), distinct)
        marks = pc.if_else(apart, pc.replace_substring_regex(distinct, f"^{LETTERS}", ""), "")
        parts = pa.concat_arrays([core, marks]).dictionary_encode()
        ids = self._remembered(parts.dictionary.to_pylist()).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[:len(distinct)], ids[len(distinct):], pa.scalar(b"", pa.large_binary())).take(words.indices)
        # The ids of all words lie in one buffer, text after text.
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(ids).to_numpy())])[split.offsets.to_numpy() - split.offsets[0].as_py()]
        packed, end = memoryview(ids.buffers()[2] or b""), np.array([end_id], dtype=self.id_type).tobytes()
        return [b"".join((packed[a:b], end)) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once per process."""
    if path not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        _encoders[path] = WordEncoder(path)
        remembered.append(_encoders[path].words)
    return _encoders[path]


def as_uint32(ids: bytes, id_type: np.dtype) -> np.ndarray:
    """Packed ids as little-endian unsigned 32-bit values."""
    return np.frombuffer(ids, dtype=id_type).astype("<u4")


def token_batches(rows: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) for batches of (doc_id, text), in slices that bound a worker's memory."""
    own = encoder(tokenizer_path)
    for piece in text_slices(rows):
        ids = pa.array(own.encode(piece.column("text"), end_id), pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), ids], ["doc_id", "ids"])


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns that :func:`token_batches` takes."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids (packed, see :class:`WordEncoder`), one row per document; null text is just ``end_id``."""
    picked = id_and_text(docs, id_col, text_col)
    kind = picked.schema["doc_id"].dataType.simpleString()
    return picked.mapInArrow(lambda rows: token_batches(rows, tokenizer_path, end_id), f"doc_id {kind}, ids binary")
