"""Versioned tables and segments: what readers see after stops, reruns and compactions."""

from pyspark.sql.types import LongType, StructField, StructType

from tallyspark.sources.store import Segments, VersionedFolder, VersionedTable, write_tables

SCHEMA = StructType([StructField("x", LongType())])


def test_uncommitted_version_is_ignored_and_numbers_move_on(spark, root):
    table = VersionedTable(spark, f"{root}/t")
    assert table.latest() is None and table.read(SCHEMA).count() == 0
    first = table.write(spark.createDataFrame([(1,)], SCHEMA))
    stopped = table.begin()
    spark.createDataFrame([(99,)], SCHEMA).write.parquet(f"{stopped.path}/data")  # no commit marker
    assert table.latest() == first
    assert [r.x for r in table.read(SCHEMA).collect()] == [1]
    second = table.write(spark.createDataFrame([(2,)], SCHEMA), tag=7)
    assert second.number == stopped.number + 1 and table.latest().tag == 7
    assert [r.x for r in table.read(SCHEMA).collect()] == [2]


def test_tables_of_one_version_commit_together(spark, root):
    folder = VersionedFolder(spark, f"{root}/f")
    v = write_tables(spark, folder, {"a": spark.createDataFrame([(1,)], SCHEMA),
                                     "b": spark.createDataFrame([(2,)], SCHEMA)}, tag=3)
    assert folder.latest() == v and v.tag == 3


def test_segments_read_base_and_later_deltas(spark, root):
    seg = Segments(spark, f"{root}/s", compact_every=3)
    seg.commit({"t": spark.createDataFrame([(1,)], SCHEMA)}, tag=1, base=False)
    seg.commit({"t": spark.createDataFrame([(2,)], SCHEMA)}, tag=2, base=False)
    assert sorted(r.x for r in seg.read("t", SCHEMA).collect()) == [1, 2]
    assert seg.due_for_base()
    seg.commit({"t": spark.createDataFrame([(10,)], SCHEMA)}, tag=3, base=True)
    assert not seg.due_for_base()
    seg.commit({"t": spark.createDataFrame([(11,)], SCHEMA)}, tag=4, base=False)
    assert sorted(r.x for r in seg.read("t", SCHEMA).collect()) == [10, 11]
    assert seg.last_tag() == 4 and seg.due_for_base()
