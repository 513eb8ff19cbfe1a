"""Latest or first row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order``.

    Written as ``row_number() = 1`` so that Spark plans a per-task group limit
    before the shuffle: at most one row per key and task crosses the network.
    Null keys form one group of their own.  Give ``order`` a full tie-break
    where rows can tie.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_row", F.row_number().over(w)).where(F.col("_row") == 1).drop("_row")


def row_hash(df: DataFrame) -> Column:
    """A hash of every column of ``df``: a last, arbitrary but repeatable tie-break."""
    return F.expr("xxhash64(" + ", ".join(f"`{c}`" for c in df.columns) + ")")
