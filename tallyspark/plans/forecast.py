"""Revenue of the coming month, forecast from what was known when it began."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import month_start
from tallyspark.functions.numeric import exact, exact_sum
from tallyspark.sources.tables import Sources

LOOK_BACK = 12  # months
FADING = 0.6  # weight of a month against the one after it


def _next_month(ts: Column) -> Column:
    """The first month that begins after a moment."""
    return F.add_months(month_start(ts), 1)


def _days(month: Column) -> Column:
    return F.day(F.last_day(month))


def revenue_moves(src: Sources) -> DataFrame:
    """lop_cn, month, known_from, known, actual: how the revenue of each branch and month became known.

    ``known`` summed up to a month's start is what was on record then: every
    version of a lesson adds its price at the first month's start after it
    arrived and takes it off again when its successor counts.  ``actual`` is
    the revenue of the current versions, in rows without ``known_from``.
    Lessons are summed by class before the classes are joined; the result has
    a few rows for each branch and month.
    """
    following = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    versions = src.raw("lesson_details").where(F.col("id").isNotNull()).select(
        "lop_id", month_start(F.col("date_created")).alias("month"), exact(F.coalesce("price", F.lit(0.0))).alias("price"),
        _next_month(F.col("updated_at")).alias("since"), _next_month(following).alias("until"))
    nothing = F.lit(0).cast("decimal(18,6)")
    replaced, brief = F.col("until").isNotNull(), F.col("until") == F.col("since")

    def move(at: Column, known: Column, actual: Column) -> Column:
        return F.struct(at.alias("known_from"), known.cast("decimal(18,6)").alias("known"), actual.alias("actual"))

    moves = F.when(brief, F.array().cast("array<struct<known_from:date,known:decimal(18,6),actual:decimal(18,6)>>")) \
        .when(replaced, F.array(move(F.col("since"), F.col("price"), nothing), move(F.col("until"), -F.col("price"), nothing))) \
        .otherwise(F.array(move(F.col("since"), F.col("price"), nothing), move(F.lit(None).cast("date"), nothing, F.col("price"))))
    sums = [F.sum(c).alias(c) for c in ("known", "actual")]
    per_class = versions.select("lop_id", "month", F.inline(moves)).groupBy("lop_id", "month", "known_from").agg(*sums)
    branches = src.classes.where(F.col("lop_cn").isNotNull()).select("lop_id", "lop_cn")
    return per_class.join(branches, "lop_id").groupBy("lop_cn", "month", "known_from").agg(*sums)


def revenue_forecast_branch(src: Sources) -> DataFrame:
    """lop_cn, month, forecast, actual from the 13th month of the history to the month after its last.

    The forecast is the revenue a day of the twelve months before, the latest
    months counting most, times the days of the month.  It uses only what was
    on record when the month began, so forecasts of past months show the
    errors that were really made.  A branch without lessons on record gets 0.
    """
    moves = revenue_moves(src)
    current = moves.where(F.col("known_from").isNull())
    actual = current.select("lop_cn", "month", F.col("actual").cast("double").alias("actual"))
    # One row: the history's months and its branches, of which there are few.
    span = current.agg(F.add_months(F.min("month"), LOOK_BACK).alias("first"), F.add_months(F.max("month"), 1).alias("last"),
                       F.collect_set("lop_cn").alias("branches")).where(F.col("first") <= F.col("last"))
    calendar = span.select("last", "branches", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")) \
        .select("month", (F.col("month") == F.col("last")).alias("coming"), F.explode("branches").alias("lop_cn"))

    # A month's revenue counts in the forecasts of the twelve months after it, from the one at whose start it was known.
    first, last = F.greatest("known_from", F.add_months("month", 1)), F.add_months("month", LOOK_BACK)
    used = moves.where(F.col("known_from").isNotNull() & (first <= last)).select(
        "lop_cn", F.col("month").alias("of"), "known", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    known = used.groupBy("lop_cn", "month", "of").agg(exact_sum("known").alias("known"))
    age = F.months_between("month", "of") - 1
    weighted = known.groupBy("lop_cn", "month").agg(F.sum(F.col("known") * F.pow(F.lit(FADING), age)).alias("weighted"))
    days = reduce(add, [F.lit(FADING ** i) * _days(F.add_months("month", -1 - i)) for i in range(LOOK_BACK)])
    expected = F.coalesce(F.col("weighted"), F.lit(0.0)) / days * _days(F.col("month"))
    return calendar.join(weighted, ["lop_cn", "month"], "left").join(actual, ["lop_cn", "month"], "left").select(
        "lop_cn", "month", F.greatest(expected, F.lit(0.0)).alias("forecast"),
        F.when(~F.col("coming"), F.coalesce("actual", F.lit(0.0))).alias("actual"))
