"""Grid unpivot and fixed-share allocation, written as generators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return repr(value)


def unpivot_cells(df: DataFrame, keep: Sequence[str],
                  cells: Sequence[tuple[str, dict[str, object]]], value_name: str) -> DataFrame:
    """One output row per (input row, cell column).

    ``cells`` lists the cell columns with literal attributes for each (for a
    roster: its weekday and shift), so no column name is parsed per row.  The
    generator is given as one SQL expression, so building it is a single call
    however many cells there are.
    """
    structs = []
    for name, attrs in cells:
        fields = [f"'{a}', {_sql_literal(v)}" for a, v in attrs.items()]
        structs.append(f"named_struct({', '.join(fields)}, '{value_name}', `{name}`)")
    return df.select(*keep, F.expr(f"inline(array({', '.join(structs)}))"))


def allocate_shares(df: DataFrame, value_col: str, shares: Sequence[tuple[int, float]],
                    key_name: str, out_name: str) -> DataFrame:
    """Split each row's ``value_col`` into one row per (key, share)."""
    pairs = F.array(*[F.struct(F.lit(k).alias(key_name), F.lit(s).alias("_share"))
                      for k, s in shares])
    exploded = df.withColumn("_pair", F.explode(pairs))
    return exploded.withColumn(key_name, F.col("_pair").getField(key_name)) \
        .withColumn(out_name, F.col("_pair").getField("_share") * F.col(value_col)) \
        .drop("_pair")


def pivot_listed(df: DataFrame, index: str, column: str, values: Sequence, measure: str,
                 prefix: str) -> DataFrame:
    """Long -> wide: one row per ``index``, one column ``{prefix}{value}`` per listed value.

    The value list is given, so Spark does not run an extra job to find it;
    all other values, null included, add up in ``{prefix}other``.  A missing
    cell is null.
    """
    listed = F.col(column).isin(*values)
    sums = [F.sum(F.when(F.col(column) == v, F.col(measure))).alias(f"{prefix}{v}") for v in values]
    other = F.sum(F.when(~F.coalesce(listed, F.lit(False)), F.col(measure))).alias(f"{prefix}other")
    return df.groupBy(index).agg(*sums, other)
