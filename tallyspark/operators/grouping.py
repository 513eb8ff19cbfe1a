"""Grouping with the reports' null rules, dense calendars and grand totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_strict(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Group, dropping rows with a null key first (a null key forms no group)."""
    return df.where(keys_not_null(keys)).groupBy(*keys).agg(*aggs)


def densified(df: DataFrame, key_col: str, value_name: str, values: Column, amount: str) -> DataFrame:
    """For every key one row per element of the array ``values``, with an ``amount`` of 0 where ``df`` has none.

    ``df`` has one row per key and value, and few values a key: a key's amounts
    are gathered into one map, next to which its rows are produced, so ``df``
    is read once and joined with nothing.
    """
    amounts = df.groupBy(key_col).agg(F.map_from_entries(F.collect_list(F.struct(value_name, amount))).alias("_amounts"))
    return amounts.select(key_col, "_amounts", F.explode(values).alias(value_name)) \
        .select(key_col, value_name, F.coalesce(F.try_element_at("_amounts", value_name), F.lit(0.0)).alias(amount))


def with_grand_total(df: DataFrame, label_col: str, sum_cols: Sequence[str],
                     label: str = "Grand total") -> DataFrame:
    """Rows of ``df`` plus one row labelled ``label`` summing each of ``sum_cols``.

    One aggregation with grouping sets ((label_col), ()): the input is read
    once, and the total is computed from the (small) grouped rows.  Without
    any rows the total row stands alone, with sums of 0.
    """
    # An extra row without values, so that there is always something to total.
    extra = df.sparkSession.range(1).select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in (label_col, *sum_cols)],
                                            F.lit(0).alias("_row"))
    rows = df.select(label_col, *sum_cols, F.lit(1).alias("_row")).unionByName(extra)
    aggs = [F.sum(c).alias(c) for c in sum_cols]
    rolled = rows.rollup(label_col).agg(*aggs, F.sum("_row").alias("_rows"), F.grouping(label_col).alias("_total"))
    empty = F.col("_rows") == 0
    sums = [F.when(empty, F.lit(0).cast(rolled.schema[c].dataType)).otherwise(F.col(c)).alias(c) for c in sum_cols]
    rolled = rolled.where(~empty | (F.col("_total") == 1)).select(label_col, *sums, "_total")
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(label)).otherwise(F.col(label_col)).alias(label_col),
        *[F.col(c) for c in sum_cols])
