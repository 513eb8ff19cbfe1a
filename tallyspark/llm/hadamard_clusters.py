"""Clusters of vectors around centroids, in whole numbers, with a progressive nearest-centroid search.

The Walsh-Hadamard transform keeps distances up to a constant factor, and sums
of squared coefficient differences only grow.  The search adds them up from
the coarsest coefficients to the finest and drops a centroid once it is
strictly worse than one whose distance is known; those that stay get all
coefficients, so the nearest centroid and its distance are exact.

Tasks send one sum per centroid; the driver holds only the centroids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.scratch import discard, written

DIMENSIONS = 64
LARGEST = 1 << 24  # components up to it keep every sum of squares within 64 bits
STEPS = ((0, 8), (8, 16), (16, 32), (32, 64))
VECTORS_AT_ONCE = 2048


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, by sums and differences of halves."""
    span = 1
    while span < DIMENSIONS:
        halves = rows.reshape(len(rows), DIMENSIONS // (2 * span), 2, span)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(rows), DIMENSIONS)
        span *= 2
    return rows


_SIGN_CHANGES = (np.diff(_hadamard(np.eye(DIMENSIONS, dtype=np.int64)), axis=0) != 0).sum(axis=0)
COARSE_TO_FINE = np.argsort(_SIGN_CHANGES)


def coefficients(rows: np.ndarray) -> np.ndarray:
    """Transformed rows, the coefficients with the fewest sign changes first."""
    return _hadamard(rows.astype(np.int64))[:, COARSE_TO_FINE]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (of equal ones the first) and squared distance, for :func:`coefficients` of both."""
    sums = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for i in range(*STEPS[0]):
        sums += (vectors[:, i, None] - centroids[:, i]) ** 2
    known = ((vectors - centroids[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, centre = np.nonzero(sums <= known[:, None])
    sums = sums[row, centre]
    for start, end in STEPS[1:]:
        sums += ((vectors[row, start:end] - centroids[centre, start:end]) ** 2).sum(axis=1)
        stays = sums <= known[row]
        row, centre, sums = row[stays], centre[stays], sums[stays]
    best = np.minimum.reduceat(sums, np.searchsorted(row, np.arange(len(vectors)))) if len(vectors) else sums
    tied = np.flatnonzero(sums == best[row])
    return centre[tied[np.searchsorted(row[tied], np.arange(len(vectors)))]], best // DIMENSIONS


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, DIMENSIONS)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a batch with their vectors, clusters and distances."""
    for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
        part = batch.slice(start, VECTORS_AT_ONCE)
        vectors = _matrix(part.column("vector"))
        yield part, vectors, *nearest(coefficients(vectors), centroids)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of the vectors nearest to each; without any it stays."""
    own = coefficients(centroids)

    def summed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(own), DIMENSIONS + 1), dtype=np.int64)  # the last column counts the vectors
        for batch in rows:
            for _, values, cluster, _ in _assigned(batch, own):
                np.add.at(sums, cluster, np.hstack([values, np.ones((len(values), 1), dtype=np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "amount"])

    total = np.zeros(len(own) * (DIMENSIONS + 1), dtype=np.int64)
    for r in vectors.mapInArrow(summed, "cell long, amount long").groupBy("cell").agg(F.sum("amount").alias("amount")).collect():
        total[r.cell] = r.amount
    total = total.reshape(len(own), DIMENSIONS + 1)
    filled = total[:, -1:] > 0
    return np.where(filled, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)


def whole_vectors(table: DataFrame, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and vector (``scale`` times each component, rounded down) of the rows with 64 finite components.

    Components beyond 2**24 after scaling count as 2**24.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    scaled = F.transform(vector_col, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    return (table.where((F.size(vector_col) == DIMENSIONS) & finite)
            .select(F.col(id_col).alias("vec_id"), scaled.alias("vector")))


def cluster_vectors(table: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, seed: str = "2",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector of :func:`whole_vectors`: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    The first centroids are the vectors with the lowest hash of seed and id, of
    equal ones the lowest vector; fewer vectors make fewer clusters.  Distances
    are squared, an inertia is their sum (null beyond 64 bits).  Rows with a
    null vector, another length or a component that is null or not finite are
    left out; repeated rows count as often as they stand.  An empty table gives
    an empty result.
    """
    vectors = written(whole_vectors(table, scale, id_col, vector_col), "vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)
    own = coefficients(centroids)

    def placed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for part, _, cluster, distance in _assigned(batch, own):
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    found = written(vectors.mapInArrow(placed, f"vec_id {kind}, cluster int, distance long"), "clusters")
    discard(vectors)
    sums = {r.cluster: int(r.total) for r in
            found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}

    def long_or_none(n: int) -> int | None:
        return n if n < 1 << 63 else None

    about = [(i, long_or_none(sums.get(i, 0)), long_or_none(sum(sums.values())), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    # One row per centroid, so the table that is broadcast has as many rows as there are clusters.
    described = table.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
