"""One or several reporting periods, each identified by its start date (the period key).

Reports computed for many periods at once (a monthly history) carry the key
``pk`` through every grouping and join, so all periods are computed by one
plan; a single period is the same plan with one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import during
from tallyspark.params import Period

PK = "pk"


class Periods:
    def __init__(self, periods: Sequence[Period]):
        items = sorted(periods, key=lambda p: p.start)
        if not items:
            raise ValueError("no period given")
        for a, b in zip(items, items[1:]):
            if b.start <= a.end:
                raise ValueError(f"periods {a} and {b} overlap")
            if a.whole_days != b.whole_days:
                raise ValueError("periods count their end days in different ways")
        self.items = items

    @classmethod
    def of(cls, period: "Period | Periods") -> "Periods":
        return period if isinstance(period, Periods) else cls([period])

    @property
    def single(self) -> bool:
        return len(self.items) == 1

    @property
    def covering(self) -> Period:
        """One period from the first start to the last end, for reading the facts of all periods."""
        return Period(self.items[0].start, self.items[-1].end, self.items[-1].whole_days)

    def key(self, ts: Column) -> Column:
        """Key of the period a fact timestamp falls in; null outside every period."""
        expr = None
        for p in self.items:
            cond = during(ts, p)
            expr = F.when(cond, F.lit(p.start)) if expr is None else expr.when(cond, F.lit(p.start))
        return expr

    def in_force(self, df: DataFrame, date_col: str, until: Column | None = None) -> DataFrame:
        """Each row once per period whose end is on or after ``date_col`` and before ``until`` (null: no end).

        Adds ``pk`` and the period bounds ``_p_start`` and ``_p_end``.
        """
        bounds = F.array(*[F.struct(F.lit(p.start).alias(PK), F.lit(p.start).alias("_p_start"),
                                    F.lit(p.end).alias("_p_end")) for p in self.items])
        live = F.filter(bounds, lambda b: b["_p_end"] >= F.col(date_col))
        if until is not None:
            live = F.filter(live, lambda b: until.isNull() | (b["_p_end"] < until))
        return df.withColumn("_p", F.explode(live)) \
            .select(*[F.col(c) for c in df.columns], F.col(f"_p.{PK}").alias(PK),
                    F.col("_p._p_start").alias("_p_start"), F.col("_p._p_end").alias("_p_end"))

    def latest_in_force(self, df: DataFrame, key: str, date_col: str, ties: Sequence[Column]) -> DataFrame:
        """Per period and ``key`` the latest row dated on or before the period's end, with the columns of in_force.

        ``ties`` orders rows of one date, the one in force first; null keys
        form one group.  A row is in force until the next one of its key, so
        rows are sorted once and only then repeated for their periods.
        """
        newer = F.lag(date_col).over(Window.partitionBy(key).orderBy(F.col(date_col).desc(), *ties))
        dated = df.where(F.col(date_col).isNotNull()).withColumn("_until", newer)
        return self.in_force(dated, date_col, F.col("_until")).drop("_until")
