import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import packing, rows, token_files, tokens
from tallyspark.llm.scratch import new_path

from .data import SCHEMA, odd_rows, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs():
    tricky = "It's  we'll　don't ÁB\x1cC\x85D <|endoftext|> 12ab́ ΑΣ Σ"
    return odd_rows() + prose(2, 60) + [(900, tricky, "en", "s", 1, 1, "n")]


@pytest.fixture(scope="module")
def ids(docs):
    own = Tokenizer.from_file(TOKENIZER)
    return [own.encode(r[1] or "", add_special_tokens=False).ids for r in docs]


def test_ids_of_random_unicode_match_the_tokenizer():
    rng = random.Random(11)
    own, words = Tokenizer.from_file(TOKENIZER), tokens.encoder(TOKENIZER)
    # Made-up strings from letters, marks, white space, special tokens and any other code points.
    pieces = ["\u0130", "\u0130&", "I\u0307", "<|endoftext|>", "<|startoftext|>", "<|", "|>", " ", "\n", "\x85", "\xa0", "\u2003", "'s", "'", ".", "&!", "\u03a3", "\ufb01",
              "Ab", "don", "e\u0301", "\u0e33", "\uff21", "1", "\u00b2", "\U0001f600", "\u200d"]
    texts = ["".join(rng.choice(pieces) if rng.random() < 0.7 else chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0xE000, 0x11000)]))
                     for _ in range(rng.randrange(12))) for _ in range(20_000)]
    got = words.encode(pa.array(texts), 1)
    wrong = [t for t, ids in zip(texts, got) if np.frombuffer(ids, words.id_type).tolist() != [*own.encode(t, add_special_tokens=False).ids, 1]]
    assert not wrong, wrong[:5]


def test_other_operators_start_without_the_words_that_a_worker_remembers():
    own, texts = tokens.encoder(TOKENIZER), pa.array(["Plain words, then some more."])
    ids = own.encode(texts, 1)
    assert own.words
    step = rows.leaving_no_memory(lambda batches: (len(own.words) for _ in batches))
    assert [*step(iter([None]))] == [0]
    assert own.encode(texts, 1) == ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("capacity", [4096, 64])
def test_pieces_cover_every_document_and_fill_sequences(spark, docs, ids, capacity):
    rows = packing.pack(spark.createDataFrame(docs, SCHEMA).repartition(3), TOKENIZER, capacity=capacity).collect()
    expected = defaultdict(list)
    for row, own in zip(docs, ids):
        expected[row[0], len(own) + 1].append([*own, 2])
    covered = Counter()
    for r in rows:
        assert any(crc(own[r.start:r.start + r.length]) == r.ids_crc32 for own in expected[r.doc_id, r.doc_tokens])
        covered[r.doc_id, r.doc_tokens] += r.length
    assert covered == {key: key[1] * len(own) for key, own in expected.items()}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))]
        assert sum(p[1] for p in parts) <= capacity
    total = sum(covered.values())
    assert len(sequences) <= total * 1.001 / capacity + 1


def test_token_files_round_trip_in_id_order(spark, docs, ids, monkeypatch):
    path = new_path(spark, "round-trip")
    token_files.write_token_files(spark.createDataFrame(docs, SCHEMA).repartition(3), path, TOKENIZER)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted([d[0] for d in docs], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [sum(q.n_tokens for q in rows[:i]) for i in range(len(rows))]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter((d[0], len(i) + 1, crc([*i, 1])) for d, i in zip(docs, ids))


def test_coder_decodes_from_every_checkpoint_and_notices_damage():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.3, 700_001), 49_407).astype(np.uint32)
    coder = token_files.Coder(token_files.scaled_frequencies(np.bincount(ids, minlength=49_408)))
    block = coder.encode(ids)
    stretch = block["lanes"] * token_files.STEPS_PER_CHECKPOINT
    assert len(block["states"]) == 3 and len(block["stream"]) < 2 * len(ids)
    for i in (2, 0, 1):
        assert (coder.decode(block, len(ids), i) == ids[i * stretch:(i + 1) * stretch]).all()
    damaged = bytearray(block["stream"])
    damaged[len(damaged) // 2] ^= 1
    with pytest.raises(ValueError):
        for i in range(3):
            coder.decode({**block, "stream": bytes(damaged)}, len(ids), i)


def test_frequencies_of_many_rare_ids_fit():
    counts = np.ones(49_408, dtype=np.int64)
    counts[0] = 10**12
    scaled = token_files.scaled_frequencies(counts)
    assert scaled.sum() == 1 << token_files.SCALE_BITS and scaled.min() == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert packing.pack(none, TOKENIZER).count() == 0
    path = new_path(spark, "empty")
    token_files.write_token_files(none, path, TOKENIZER)
    assert token_files.read_token_files(spark, path).count() == 0
