import re
from collections import Counter, defaultdict

import pytest

from tallyspark.llm import mixing

from .data import SCHEMA, odd_rows, prose


def targets_by_hand(sizes, weights, share, most):
    """Share the budget by weight, cap, and share the rest again until nothing is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, capped = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        left = budget - sum(capped.values())
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: float(most * sizes[s]) for s in free if shares[s] > most * sizes[s]}
        if not over:
            return {**shares, **capped}
        capped |= over


@pytest.mark.parametrize(("share", "most"), [(1.5, 2), (0.3, 1), (1.9, 2)])
def test_sources_reach_their_targets(spark, share, most):
    docs = odd_rows()[:-1] + prose(3, 400, 60)
    table = spark.createDataFrame(docs, SCHEMA)
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    rows = mixing.mix(table.repartition(3), (3, 1, 2), share, most).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in rows) == Counter((d[0], d[3], words(d[1])) for d in docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= most * r.size
    expected = targets_by_hand(sizes, (3, 1, 2), share, most)
    for r in rows:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        assert abs(taken[r.source] - r.target) <= 1
    again = mixing.mix(table.repartition(5), (3, 1, 2), share, most).collect()
    assert Counter((r.doc_id, r.size, r.taken) for r in again) == Counter((r.doc_id, r.size, r.taken) for r in rows)


def test_mixed_rows_repeat_each_row_as_often_as_it_is_taken(spark):
    docs = [(i, *row[1:]) for i, row in enumerate(odd_rows() + prose(5, 80))]
    table = spark.createDataFrame(docs, SCHEMA)
    times = {r.doc_id: 1 if r.size == 0 else int(r.taken / r.size + 0.5) for r in mixing.mix(table).collect()}
    mixed = mixing.mixed_rows(table)
    assert mixed.columns == table.columns
    assert Counter(map(tuple, mixed.collect())) == Counter({d: times[d[0]] for d in docs if times[d[0]]})


def test_a_source_of_one_long_text_meets_its_target(spark):
    docs = [(0, "word " * 20_000, "en", "a")] + [(i, "some more words", "en", "b") for i in range(1, 5_000)]
    rows = mixing.mix(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"), (1, 1), 1.5, 2).collect()
    long = next(r for r in rows if r.doc_id == 0)
    # 34,997 words in all; half of 1.5 times that is 26,247 for each source.
    assert long.taken == 26_247 and sum(r.taken for r in rows) == 2 * 26_247


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixing.mix(none).isEmpty() and mixing.mixed_rows(none).isEmpty()
