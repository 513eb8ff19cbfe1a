"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.scratch import discard, written


def _towards_minimum(edges: DataFrame) -> DataFrame:
    """Every edge (u, v) with the smallest node among u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(smallest, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, root) for every node that has an edge; root is the smallest node reachable.

    Each round links larger neighbours to the local minimum, then smaller
    ones, until the edges form stars (logarithmically many rounds).  Every
    round is two group-and-join steps over the edge table; hubs are reduced to
    one minimum per task before the shuffle, and no neighbour list is built.
    The driver only sees a count and a checksum per round.
    """
    stars = written(edges.select(F.col(left).alias("u"), F.col(right).alias("v"))
                    .where("u <> v").distinct(), "edges")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        large = _towards_minimum(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")) \
            .where("u <> v").distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        near = _towards_minimum(down)
        small = near.select(F.col("v").alias("u"), F.col("low").alias("v")) \
            .union(near.select("u", F.col("low").alias("v"))).where("u <> v").distinct()
        after_table = written(small, "edges")
        state = after_table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        discard(stars)
        stars = after_table
        if tuple(state) == before:
            break
        before = tuple(state)
    roots = stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(stars.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
