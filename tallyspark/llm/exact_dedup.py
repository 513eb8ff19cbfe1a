"""Exact deduplication by deterministic block naming.

A text without white space is cut into fixed-size blocks.  Equal blocks get
the same integer name and different blocks different names; then adjacent
pairs of names are named again, until one name per document is left.  That
name is the document's identity: equal exactly for equal texts.

Names are given in shards: the shard is the block's 64-bit hash, and inside a
shard the distinct blocks are sorted and numbered.  A shard nearly always has
one block, which a minimum and a maximum prove without moving the copies, so
only the shards with several blocks are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.llm.rows import keep_rows, text_key
from tallyspark.llm.scratch import discard, written

BLOCK_CHARS = 16_384
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text with null as empty and every ASCII white-space character deleted."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _named(blocks: DataFrame) -> DataFrame:
    """Add ``name`` (shard, number) to rows with ``shard`` and ``block``; collision-free."""
    crowded = (blocks.groupBy("shard").agg(F.min("block").alias("low"), F.max("block").alias("high"))
               .where("low <> high").select("shard"))
    crowded = written(crowded, "crowded")  # as a rule empty; its known size lets Spark broadcast it
    numbers = written(blocks.join(crowded, "shard", "left_semi").select("shard", "block").distinct()
                      .withColumn("number", F.row_number().over(Window.partitionBy("shard").orderBy("block"))), "numbers")
    return (blocks.join(numbers, ["shard", "block"], "left")
            .withColumn("name", F.struct("shard", F.coalesce("number", F.lit(1)).alias("number"))).drop("number"))


def document_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: row_id, doc_id, text_key, n_chars (original code points), text_sha256, name.

    Equal normalised texts, and only those, have equal ``name``.  Null text
    counts as empty; repeated rows and repeated or null ids stay separate rows
    (``row_id`` tells them apart).  Other columns are ignored.
    """
    text = without_white_space(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"), F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                       text.alias("plain"))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.length("plain") / block_chars)).cast("int")
    blocks = written(
        rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text_key", "n_chars",
                    F.sha2("plain", 256).alias("text_sha256"), n_blocks.alias("n_blocks"), "plain")
        .withColumn("blocks", F.transform(F.sequence(F.lit(0), F.col("n_blocks") - 1),
                                          lambda i: F.substring("plain", i * block_chars + 1, F.lit(block_chars))))
        .drop("plain"), "blocks")
    parts = (blocks.select("row_id", "n_blocks", F.posexplode("blocks").alias("place", "block"))
             .withColumn("shard", F.xxhash64("block")))
    names = written(_named(parts).select("row_id", "n_blocks", "place", "name"), "names")
    finished = names.where("n_blocks = 1").select("row_id", F.lit(0).alias("height"), "name")
    longest = blocks.agg(F.max("n_blocks")).first()[0] or 1
    level, height = names.where("n_blocks > 1"), 0
    while longest > 1:
        longest, height = (longest + 1) // 2, height + 1
        pairs = (level.groupBy("row_id", "n_blocks", F.floor(F.col("place") / 2).cast("int").alias("place"))
                 .agg(F.min(F.struct("place", "name")).alias("first"), F.max(F.struct("place", "name")).alias("last"),
                      F.count("*").alias("width"))
                 .select("row_id", F.ceil(F.col("n_blocks") / 2).cast("int").alias("n_blocks"), "place",
                         F.struct(F.col("first.name").alias("a"), F.col("last.name").alias("b"), "width").alias("block")))
        level = written(_named(pairs.withColumn("shard", F.xxhash64("block")))
                        .select("row_id", "n_blocks", "place", "name"), "names")
        finished = finished.union(level.where("n_blocks = 1").select("row_id", F.lit(height), "name"))
        level = level.where("n_blocks > 1")
    named = written(blocks.select("row_id", "doc_id", "text_key", "n_chars", "text_sha256")
                    .join(finished.select("row_id", F.struct("height", "name").alias("name")), "row_id"), "identities")
    discard(blocks)
    return named


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Of equal texts the row with the most original code points stays, then the
    smallest doc_id (null last), then the first row.  Exactly one row of each
    group has ``kept``; an empty table gives an empty result.
    """
    named = document_names(docs, id_col, text_col, block_chars)
    order = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    groups = named.groupBy("name").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    return (named.join(groups, "name")
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                    (F.col("row_id") == F.col("best.row_id")).alias("kept"), "text_sha256", "text_key"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, one of each group of equal texts (see :func:`exact_duplicates`)."""
    return keep_rows(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
