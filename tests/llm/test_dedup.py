import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyspark.llm import count_min, exact_dedup, simhash, substring_dedup
from tallyspark.llm.components import connected_components

from .data import SCHEMA, odd_rows, prose


@pytest.fixture(scope="module")
def docs(spark):
    return odd_rows() + prose(1, 120)


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame(docs, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("block_chars", [16_384, 7])
def test_exact_duplicates_match_grouping_by_text(table, docs, block_chars):
    groups = defaultdict(list)
    for row in docs:
        groups["".join(words(row[1]))].append((-len(row[1] or ""), row[0] is None, row[0] or 0))
    expected = Counter()
    for text, members in groups.items():
        best = min(members)
        for n, (_, missing, doc) in enumerate(sorted(members)):
            expected[(None if missing else doc, None if best[1] else best[2], len(members), n == 0, hashlib.sha256(text.encode()).hexdigest())] += 1
    got = exact_dedup.exact_duplicates(table, block_chars=block_chars)
    assert Counter(tuple(r) for r in got.drop("text_key").collect()) == expected


def test_without_exact_copies_keeps_all_columns_and_one_row_each(table, docs):
    kept = exact_dedup.without_exact_copies(table).collect()
    texts = Counter("".join(words(r.text)) for r in kept)
    assert set(texts) == {"".join(words(r[1])) for r in docs} and max(texts.values()) == 1
    assert {tuple(r) for r in kept} <= set(docs)


def brute_fingerprint(text):
    own = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    parts = words(own)
    size = min(3, len(parts))
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i:i + size]).encode(), 42) for i in range(len(parts) - size + 1)] if parts else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(table, docs):
    prints = [brute_fingerprint(r[1]) for r in docs]
    component = list(range(len(docs)))
    for _ in docs:
        before = list(component)
        for i, a in enumerate(prints):
            component[i] = min(component[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
        if component == before:
            break
    lowest = {c: min((d[0] for d, k in zip(docs, component) if k == c and d[0] is not None), default=None) for c in component}
    got = simhash.near_duplicates(table)
    assert Counter(tuple(r) for r in got.select("doc_id", "fingerprint", "component_id").collect()) == Counter(
        (d[0], f"{p:016x}", lowest[c]) for d, p, c in zip(docs, prints, component))
    assert simhash.without_near_copies(table).count() == len(set(component))


@pytest.mark.parametrize("max_bits", [0, 1, 2])
@pytest.mark.parametrize("segments", [5, 13])
def test_links_join_exactly_the_close_fingerprints(spark, max_bits, segments):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(4):
            flips = [1 << rng.randrange(64) for _ in range(rng.randrange(1, 4))]
            for f in flips:
                p ^= f
            prints.add(p)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), max_bits, segments)
    found = {frozenset((signed[r.a], signed[r.b])) for r in links.collect()}
    close = {frozenset((a, b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= max_bits}

    def classes(pairs):
        root = {p: p for p in prints}
        for _ in prints:
            for a, b in map(tuple, pairs):
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert found <= close and classes(found) == classes(close)


def test_later_budgets_split_crowded_chains(spark):
    # All share the first half of their bits and differ in many of the others, but for one close pair.
    rng = random.Random(3)
    crowd = [rng.getrandbits(31) << 32 | 12345 for _ in range(300)]
    table = spark.createDataFrame([(p,) for p in [*crowd, crowd[0] ^ (1 << 40)]], "fingerprint long")
    members = {r.fingerprint for r in simhash.chain_members(table).collect()}
    assert {crowd[0], crowd[0] ^ (1 << 40)} <= members and len(members) < len(crowd) / 2
    assert [{r.a, r.b} for r in simhash.near_links(table).collect()] == [{crowd[0], crowd[0] ^ (1 << 40)}]


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 1000 for i in range(1000, 1100)}}


@pytest.mark.parametrize("size", [count_min.Sketch(3, 16), count_min.Sketch(4, 18), count_min.Sketch(1, 16)])
def test_sketch_never_counts_too_little_and_keeps_its_size(spark, size):
    rng = random.Random(5)
    keys = [min(int(rng.expovariate(1e-5)), 1 << 47) - 1000 for _ in range(60_000)] + [7] * 1000
    table = spark.createDataFrame([(keys[i:i + 100],) for i in range(0, len(keys), 100)] + [([],)], "keys array<long>").repartition(5)
    counters = np.zeros(size.rows << size.width_bits, dtype=np.uint8)
    blocks = size.merged(table, "keys").collect()
    for r in blocks:
        counters[r.block << 16:(r.block + 1) << 16] = np.frombuffer(pa.decompress(r.counts, 1 << 16, "zstd"), np.uint8)
    assert len(blocks) == size.rows << size.width_bits - 16
    true, n = np.unique(np.array(keys), return_counts=True)
    estimates = counters[size.counters(true)].min(axis=0)
    assert (estimates >= np.minimum(n, 255)).all()
    assert (size.may_repeat(true, size.repeated(table, "keys")) == (estimates > 1)).all()


@pytest.mark.parametrize("window", [35, 5])
def test_repeated_windows_match_brute_force(table, docs, window):
    texts = [words(r[1]) for r in docs]
    starts = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    expected = Counter()
    for row, text in zip(docs, texts):
        gone = {j for i in range(len(text) - window + 1) if starts[tuple(text[i:i + window])] > 1 for j in range(i, i + window)}
        kept = " ".join(w for j, w in enumerate(text) if j not in gone)
        expected[(row[0], len(text), len(gone), hashlib.sha256(kept.encode()).hexdigest())] += 1
    assert Counter(tuple(r) for r in substring_dedup.remove_repeats(table, window).drop("kept_text").collect()) == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert exact_dedup.without_exact_copies(none).columns == none.columns
