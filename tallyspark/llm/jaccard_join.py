"""Near-duplicates by the Jaccard similarity of word shingles, found with a grouped prefix join.

Shingles have one order for all documents, the rarest first.  Two sets that
are similar enough share a shingle within a short prefix of each, so only
those meet.  Shingles that no other document has come first and can meet
nothing: a document with more of them than the similarity allows is out before
any join, which a quarter of all shingles mostly proves.

Documents with the same prefix and size form one group, and filters on size
and position judge pairs of groups.  The members of the groups that share a
shingle are first compared with one central document, which links most copies
at once; only members of groups that are still in different components are
then compared with each other.  A crowd of near copies therefore costs rows in
proportion to its members, and no link between two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.rows import text_key
from tallyspark.llm.scratch import discard, written
from tallyspark.llm.substring_dedup import rolling
from tallyspark.operators.membership import possible_members

FIRST_PART = np.uint64(1 << 62)  # hashes below it are a quarter of all


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words, A-Z lower-cased; a shorter text is one run."""
    words = (text or b"").lower().split()  # for bytes: exactly the ASCII white space
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.unique(rolling(hashes, min(size, len(words)))) if words else hashes


def _per_text(texts: DataFrame, size: int, columns: str, values: Callable[[np.ndarray], tuple]) -> DataFrame:
    """The columns of ``texts`` but the text itself, and what ``values`` makes of each text's shingle set."""
    kept = [c for c in texts.columns if c != "text"]
    schema = ", ".join([f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept] + [columns])
    kinds = [pa.list_(pa.int64()) if "array" in c else pa.int64() for c in columns.split(",")]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            made = zip(*(values(shingle_set(x.as_py(), size)) for x in batch.column("text").cast(pa.binary())))
            arrays = [pa.array(v, kind) for v, kind in zip(made, kinds)] or [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays],
                                             [*kept, *(c.split()[0] for c in columns.split(","))])

    return texts.mapInArrow(batches, schema)


def _identity(shingles: np.ndarray) -> tuple[int, int, int]:
    """Number of shingles and a 128-bit digest of the set, as two signed numbers."""
    digest = np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), dtype=np.int64)
    return len(shingles), int(digest[0]), int(digest[1])


def _first_part(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    """The set's digest, as in :func:`_identity`, and its hashes in the first quarter."""
    return _identity(shingles)[1], shingles[:np.searchsorted(shingles, FIRST_PART)].view(np.int64)


def _own_shingles(sets: DataFrame, key: str) -> DataFrame:
    """(key, own): how many of the ``shingles`` of each key no other key has."""
    return (sets.select(key, F.explode("shingles").alias("shingle"))
            .groupBy("shingle").agg(F.min(key).alias(key), F.max(key).alias("last")).where(F.col(key) == F.col("last"))
            .groupBy(key).agg(F.count("*").alias("own")))


def _allowance(size: Column | str, percent: int) -> Column:
    """How many shingles of a set of this size a similar set may lack."""
    return F.floor(F.col(size) * (100 - percent) / 100) if isinstance(size, str) else F.floor(size * (100 - percent) / 100)


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """node, size, shared (shingles that others have too, rarest first), own, prefix; only nodes that can have a link."""
    each = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("nodes")).where("nodes > 1")
    return (each.join(often, "shingle").groupBy("node").agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("nodes", "shingle"))).alias("ordered"))
        .select("node", "size", F.col("ordered.shingle").alias("shared"), (F.col("size") - F.size("ordered")).alias("own"))
        .where(F.col("own") <= _allowance("size", percent))
        .withColumn("prefix", F.slice("shared", F.lit(1), (_allowance("size", percent) + 1 - F.col("own")).cast("int"))))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sets whose first common shingle stands at these places can share enough (size and position filter)."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return left * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough, by their exact intersection."""
    sides = [nodes.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col("shared").alias(f"shared_{s}")) for s in "ab"]
    common = F.size(F.array_intersect("shared_a", "shared_b"))
    return (pairs.join(sides[1], "b").join(sides[0], "a")
            .where(common * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b"))


def _places(groups: DataFrame) -> DataFrame:
    """One row per group and prefix shingle, with the shingle's place among all of the group's."""
    return (groups.select("group", "size", "own", "component", F.posexplode("prefix").alias("at", "shingle"))
            .withColumn("place", F.col("own") + F.col("at")).drop("at"))


def _central_pairs(nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of every member of a group with the central document of each shingle in its prefix.

    The central document has the fewest shingles of its own: an original among its edited copies.
    """
    groups = nodes.groupBy("size", "own", "prefix").agg(F.min("node").alias("group"))
    places = _places(groups.withColumn("component", F.lit(None)))
    centres = (places.groupBy("shingle").agg(F.min(F.struct("own", "place", "group", "size")).alias("c"), F.count("*").alias("groups"))
               .select("shingle", "c.*"))
    met = (places.alias("x").join(centres.alias("c"), "shingle").where(_may_link("x", "c", percent))
           .select("x.group", F.col("c.group").alias("a")).distinct())
    members = nodes.join(groups, ["size", "own", "prefix"]).select("group", F.col("node").alias("b"))
    return members.join(met, "group").where("a <> b").select("a", "b")


def _other_pairs(nodes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of groups that share a prefix shingle but not a component.

    Groups are told apart by component here.  Of each shingle's groups, those
    outside the component of its largest part meet all others.
    """
    placed = nodes.join(components, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")
    groups = written(placed.groupBy("size", "own", "prefix", "component").agg(F.min("node").alias("group")), "groups")
    places = _places(groups)
    parts = places.groupBy("shingle", "component").agg(F.count("*").alias("groups"), F.min(F.col("size")).alias("least"))
    main = (parts.groupBy("shingle").agg(F.max(F.struct("groups", "component")).alias("main"), F.count("*").alias("parts"),
                                         F.min("least").alias("least")).where("parts > 1")
            .select("shingle", F.col("main.component").alias("main"), "least"))
    # A group whose place is too late even for the smallest partner can have no link here.
    able = ((F.col("size") - F.col("place")) * (100 + percent) >= (F.col("size") + F.col("least")) * percent)
    meeting = written(places.join(main, "shingle").where(able).drop("own", "least"), "meeting")
    x, y = meeting.where("component <> main").alias("x"), meeting.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.group") < F.col("y.group"))
    met = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & once
                  & _may_link("x", "y", percent))
           .select(F.least("x.group", "y.group").alias("g"), F.greatest("x.group", "y.group").alias("h")).distinct())
    members = placed.join(groups, ["size", "own", "prefix", "component"]).select("group", "node")
    return (met.join(members.select(F.col("group").alias("g"), F.col("node").alias("a")), "g")
            .join(members.select(F.col("group").alias("h"), F.col("node").alias("b")), "h").select("a", "b"))


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when their sets of word shingles have a Jaccard similarity
    of at least ``percent`` hundredths; ``component_id`` is the smallest doc_id
    of all that links reach, the document's own included (null only if all ids
    there are null).  Texts shorter than a shingle are one shingle.  Null texts
    and texts without words have none and link with nothing.  Repeated rows
    link like any other equal texts.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text_key(F.col(text_col))).alias("row_key"),
                        F.col(text_col).cast("string").alias("text"))
    survey = written(_per_text(texts, shingle_words, "size long, set_key long, set_more long", _identity), "survey")
    classes = survey.where("size > 0").groupBy("set_key", "set_more").agg(
        F.first("size").alias("size"), F.min("doc_id").alias("lowest"), F.min("row_key").alias("row_key"))
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()), "classes")

    parts = _per_text(texts.select("text"), shingle_words, "set_key long, shingles array<long>", _first_part)
    able = (classes.join(_own_shingles(parts, "set_key"), "set_key", "left")
            .where(F.coalesce("own", F.lit(0)) <= _allowance("size", percent)).select("row_key", "node", "size"))
    able = written(able, "able")
    # The filter keeps the other texts out of the join's shuffle.
    chosen = possible_members(texts.select("row_key", "text"), "row_key", able, "row_key").join(able, "row_key").select("node", "size", "text").dropDuplicates(["node"])
    sets = written(_per_text(chosen, shingle_words, "shingles array<long>", lambda s: (s.view(np.int64),)), "sets")
    nodes = written(_prefixes(sets, percent), "nodes")
    discard(able, sets)

    central = written(_verified(_central_pairs(nodes, percent), nodes, percent), "links")
    components = connected_components(central, "a", "b")
    other = _verified(_other_pairs(nodes, components, percent), nodes, percent)
    roots = connected_components(written(central.union(other), "links"), "a", "b")

    placed = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = placed.groupBy("root").agg(F.min("lowest").alias("component_id"))
    found = placed.join(lowest, "root").select("set_key", "set_more", "component_id")
    return (survey.join(found, ["set_key", "set_more"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
