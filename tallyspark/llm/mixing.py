"""Mixing sources to target weights by weighted fair queueing.

Each source hands out its documents in a fixed shuffled order, up to
``max_epochs`` times.  A document's virtual finish time is the source's words
handed out so far, this document included, divided by the source's target;
sorting all documents by it interleaves the sources in proportion, and the mix
is cut where its words reach the total budget.  The document in which a source
reaches its target is handed out in part, so even a source of a few long texts
meets it.

Running sums never meet in one task: rows are dealt into small bins by their
shuffle hash or finish time, bins are summed, and each row adds the sum of the
bins before it to its place within the bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.llm.rows import text_key
from tallyspark.llm.scratch import written

BIN_ROWS = 5_000  # about so many rows share a bin, whatever the size of the input


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: int) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``budget_share`` of all words by weight.  No target exceeds
    ``max_epochs`` times its source; what it cannot take goes to the others by
    weight.  With sources sorted by size per weight, the capped ones come
    first, so one running sum finds the level where all fits.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_epochs))
              .withColumn("fill", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * budget_share)
              .withColumn("caps_before", F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("budget") - F.col("caps_before")) / F.col("weight_left")))
    # The first source that its share does not fill sets the level for itself and all after it.
    level = F.min(F.when(F.col("level") < F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]
    return (ranked.withColumn("common", level)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")))


def _running(rows: DataFrame, group: list[str], bin_col: str, order: list[Column], amount: str, out: str) -> DataFrame:
    """Running sum of ``amount`` per group in the order (bin, order), without one task per group."""
    keys = [*group, bin_col]
    sums = rows.groupBy(*keys).agg(F.sum(amount).alias("_bin_sum"))
    before = Window.partitionBy(*group).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("_bin_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_within", F.sum(amount).over(within)).join(starts, keys)
            .withColumn(out, F.col("_within") + F.col("_before")).drop("_within", "_before"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, max_epochs: int = 2,
        seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, source, text_key, size, source_size, target, taken.

    ``size`` is the document's words, ``taken`` the words that the mix takes
    from it: up to ``max_epochs`` passes over the document, and a part of one for
    the document in which its source reaches the target.
    Reruns give the same rows: the shuffle is a hash of id and text.  A null
    source is a source of its own; rows equal in id, text and source get equal
    sizes but their own place in the queue.
    """
    rows = written(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
        F.col(source_col).cast("string").alias("source"), text_key(F.col(text_col)).alias("text_key"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.coalesce(text_col, F.lit(""))).alias("place"),
        word_count(F.col(text_col)).alias("size")), "sizes")
    bins = max(1, rows.count() // BIN_ROWS)
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, budget_share, max_epochs), "targets")
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null as a joinable name
    sized = (rows.withColumn("_source", name)
             .join(targets.select(name.alias("_source"), "source_size", "target"), "_source"))
    queued = _running(sized.withColumn("bin", F.pmod(F.shiftrightunsigned("place", 20), F.lit(bins))), ["_source"], "bin",
                      [F.col("place"), F.col("doc_id"), F.col("row_id")], "size", "reached")
    passes = (queued.select("row_id", "doc_id", "source", "text_key", "place", "size", "source_size", "target", "reached",
                            F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
              .withColumn("end", F.col("reached") + F.col("epoch") * F.col("source_size"))
              # Words of this pass that lie before the source's target; past it a source is never asked.
              .withColumn("words", F.greatest(F.lit(0), F.least("size", F.floor("target") - F.col("end") + F.col("size"))))
              .withColumn("finish", F.when(F.col("words") > 0, F.least(F.col("end") / F.col("target"), F.lit(1.0))))
              # Rows that are not asked only need a bin of their own.
              .withColumn("bin", F.coalesce(F.floor(F.col("finish") * bins), F.pmod("place", F.lit(bins)) + bins + 1)))
    passes = written(passes, "queue")
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    handed = _running(passes, [], "bin", [F.col("finish"), F.col("place"), F.col("doc_id"), F.col("row_id"), F.col("epoch")],
                      "words", "total")
    taken = F.sum(F.when(F.col("total") <= F.lit(budget) + 0.5, F.col("words")).otherwise(0))
    return (handed.groupBy("row_id")
            .agg(*[F.first(c).alias(c) for c in ("doc_id", "source", "text_key", "size", "source_size", "target")],
                 taken.alias("taken")).drop("row_id"))


def mixed_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               **settings) -> DataFrame:
    """The rows of ``docs``, all columns, each as often as the mix takes it (documents without words once).

    Documents stay whole: one taken in part counts as taken if that is half of it or more.
    Rows equal in id, text and source are all taken as often as the one taken most.
    """
    taken = mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **settings)
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int")
    wanted = (taken.groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_text"))
              .agg(F.max(times).alias("_times")).where("_times > 0"))
    keyed = docs.withColumn("_text_key", text_key(F.col(text_col)))
    match = (keyed[id_col].eqNullSafe(wanted["_id"]) & keyed[source_col].cast("string").eqNullSafe(wanted["_source"])
             & (keyed["_text_key"] == wanted["_text"]))
    return (keyed.join(wanted, match).withColumn("_pass", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
