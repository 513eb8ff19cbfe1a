"""Filters by a list of names or ids that may be given as values or as a table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict(df: DataFrame, column: str, values: Iterable | DataFrame | None, keep: bool) -> DataFrame:
    """Keep (keep=True) or drop (keep=False) rows whose ``column`` is in ``values``.

    ``values`` is a short Python collection (an ``isin`` test) or a one-column
    DataFrame (a semi or anti join, so a long list never passes the driver).
    A null ``column`` is never in the list: dropping keeps such rows.
    """
    if values is None:
        values = []
    if isinstance(values, DataFrame):
        other = values.select(F.col(values.columns[0]).alias("_value")).distinct()
        how = "left_semi" if keep else "left_anti"
        return df.join(other, df[column] == other["_value"], how)
    values = list(values)
    member = F.col(column).isin(values) if values else F.lit(False)
    if keep:
        return df.where(member)
    return df.where(~F.coalesce(member, F.lit(False)))


def membership(df: DataFrame, column: str, values: Iterable | DataFrame | None, flag: str) -> DataFrame:
    """Add boolean ``flag``: is ``column`` in ``values`` (never null; null values are not members).

    Unlike ``restrict`` this keeps every row, so one pass can treat members
    and non-members differently.
    """
    if values is None:
        values = []
    if isinstance(values, DataFrame):
        other = values.select(F.col(values.columns[0]).alias("_value")).distinct() \
            .withColumn(flag, F.lit(True))
        joined = df.join(other, df[column] == other["_value"], "left").drop("_value")
        return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    values = list(values)
    member = F.col(column).isin(values) if values else F.lit(False)
    return df.withColumn(flag, F.coalesce(member, F.lit(False)))
