import random
import re
from collections import Counter

import pytest

from tallyspark.llm import jaccard_join

from .data import SCHEMA, odd_rows, prose


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def by_hand(docs, size, percent):
    """Components over all pairs."""
    sets = [shingles(d[1], size) for d in docs]
    label = list(range(len(docs)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    lowest = {k: min((d[0] for d, own in zip(docs, label) if own == k and d[0] is not None), default=None) for k in label}
    return Counter((d[0], len(s), lowest[k] if s else d[0]) for d, s, k in zip(docs, sets, label))


def edited_copies(seed, copies, words=150):
    """Made-up copies of one text with none to six changed words, without the original, and texts that share half of it."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(900)}" for _ in range(words)]
    rows = []
    for i in range(copies):
        text = list(base)
        for _ in range(rng.randrange(1, 7)):
            text[rng.randrange(words)] = rng.choice(["changed", f"new{rng.randrange(40)}"])
        if i % 9 == 0:
            text[words // 2:] = [f"z{rng.randrange(900)}" for _ in range(rng.randrange(words))]
        if i % 11 == 0:
            del text[rng.randrange(100, words):]
        rows.append((5000 + i, " ".join(text), "en", "s", 1, 1, "n"))
    return rows


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (2, 60), (1, 100)])
def test_components_match_all_pairs(spark, size, percent):
    docs = odd_rows() + prose(7, 90, 60) + edited_copies(8, 150)
    got = jaccard_join.similar_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), size, percent)
    assert Counter(map(tuple, got.collect())) == by_hand(docs, size, percent)


def test_a_crowd_of_near_copies_makes_few_pairs(spark, monkeypatch):
    checked = []
    original = jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: checked.append(pairs.count()) or original(pairs, *rest))
    rng = random.Random(2)
    base = [f"w{i}" for i in range(200)]
    docs = [(0, " ".join(base), "en", "s", 1, 1, "n")]
    for i in range(1, 400):
        text = list(base)
        text[rng.randrange(200)] = f"own{i}"
        docs.append((i, " ".join(text), "en", "s", 1, 1, "n"))
    got = jaccard_join.similar_documents(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0} and sum(checked) < 20 * len(docs)


def test_no_documents(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], SCHEMA)).isEmpty()
    wordless = spark.createDataFrame([(1, None, *[None] * 5), (2, " ", *[None] * 5)], SCHEMA)
    assert {tuple(r) for r in jaccard_join.similar_documents(wordless).collect()} == {(1, 0, 1), (2, 0, 2)}
