import hashlib
import math
import random
from collections import Counter

import numpy as np

from tallyspark.llm import hadamard_clusters

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, vector string"  # the last two clash with internal names


def by_hand(rows, clusters, rounds):
    """Plain assignment rounds in Python's whole numbers."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in kept]
    for _ in range(rounds):
        placed = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, placed) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    placed = assign()
    inertia = Counter()
    for d, k in placed:
        inertia[k] += d
    return Counter((i, k, d, inertia[k], inertia.total(), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
                   for (i, _), (d, k) in zip(kept, placed))


def test_clusters_match_plain_rounds(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)], 1, 1, "x") for i in range(150)]
    rows += [(200 + i, [0.5] * 64, None, None, None) for i in range(30)]  # many equal vectors, so equal centroids
    rows += [(300, None, 1, 1, "x"), (301, [], 1, 1, "x"), (302, [1.0] * 63, 1, 1, "x"), (303, [1.0] * 65, 1, 1, "x"),
             (304, [1.0] * 63 + [None], 1, 1, "x"), (305, [math.nan] * 64, 1, 1, "x"), (306, [1.0] * 63 + [-math.inf], 1, 1, "x"),
             (None, [1.0] * 64, 1, 1, "x"), rows[0], (307, [60_000.0, -60_000.0] * 32, 1, 1, "x")]
    for clusters in (12, 300):
        got = hadamard_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters=clusters)
        assert Counter(map(tuple, got.collect())) == by_hand(rows, clusters, 5)


def test_search_is_exact_and_takes_the_first_of_equal_centroids():
    rng = np.random.default_rng(4)
    vectors, centroids = rng.integers(-3, 4, (500, 64)), rng.integers(-3, 4, (20, 64))
    centroids[7] = centroids[3]
    centroids[11] = -centroids[2]
    cluster, distance = hadamard_clusters.nearest(*map(hadamard_clusters.coefficients, (vectors, centroids)))
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def test_distances_beyond_64_bits_and_empty_tables(spark):
    far = [(i, [3e38 * (-1) ** i] * 64, 1, 1, "x") for i in range(600)]
    rows = hadamard_clusters.cluster_vectors(spark.createDataFrame(far, SCHEMA), clusters=1).collect()
    assert len(rows) == 600 and {r.inertia for r in rows} == {None}
    assert hadamard_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
