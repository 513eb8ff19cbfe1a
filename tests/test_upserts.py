"""Stored current rows and their sums: odd rows, and what a load reads."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tallyspark.plans.lesson_days import summary_store
from tallyspark.sources.schemas import LESSON_DETAILS
from tallyspark.streaming.upserts import CurrentRowsAggregate
from tests.helpers import plan_text

T = dt.datetime
DAY, NOON = T(2024, 5, 2), T(2024, 5, 2, 12)
OLD, NEW = T(2024, 5, 3), T(2024, 5, 4)


def lessons(spark, *rows):
    """Made-up lessons of (id, class, teacher, time, hours, price, version)."""
    return spark.createDataFrame([(i, 500, lop, gv, at, hours, price, DAY, version) for i, lop, gv, at, hours, price, version in rows],
                                 LESSON_DETAILS)


def sums(store):
    return {(r.lop_id, r.gv_id, r.day and r.day.day): (r.lesson_rows, float(r.hours), float(r.revenue), float(r.midnight_revenue))
            for r in store.result().collect()}


def test_day_sums_of_odd_rows_over_several_loads(spark, root):
    store = summary_store(spark, "odd", root)
    store(lessons(spark), 0)
    assert sums(store) == {} and store.state().isEmpty()
    first = lessons(spark, (1, 10, 7, DAY, 2.0, 5.0, OLD), (1, 10, 7, DAY, 2.0, 5.0, OLD), (2, 10, None, NOON, None, None, OLD),
                    (3, 10, 7, None, 1.0, 1.0, None), (None, 10, 7, DAY, 9.0, 9.0, NEW))
    before = {(10, 7, 2): (1, 2.0, 5.0, 5.0), (10, None, 2): (1, 0.0, 0.0, 0.0), (10, 7, None): (1, 1.0, 1.0, 0.0)}
    for load in (1, 2):
        store(first, load)
        assert sums(store) == before
    # Lesson 1 moves to another class, 2 arrives again unchanged, 3 gets its first version number, 4 is new.
    store(lessons(spark, (1, 11, 7, NOON, 2.0, 6.0, NEW), (1, 12, 7, NOON, 2.0, 8.0, OLD), (2, 10, None, NOON, None, 3.0, OLD),
                  (3, 10, 7, DAY, 1.0, 1.0, OLD), (4, 10, 7, DAY, 1.0, None, OLD)), 3)
    assert sums(store) == {(11, 7, 2): (1, 2.0, 6.0, 0.0), (10, None, 2): (1, 0.0, 0.0, 0.0), (10, 7, 2): (2, 2.0, 1.0, 1.0)}
    assert sorted(r.id for r in store.state().collect()) == [1, 2, 3, 4]


def test_sums_of_one_load_are_read_without_a_shuffle(spark, root):
    store = summary_store(spark, "one", root)
    store(lessons(spark, (1, 10, 7, DAY, 2.0, 5.0, OLD)), 0)
    assert "Exchange" not in plan_text(store.result())
    store(lessons(spark, (2, 10, 7, DAY, 2.0, 5.0, OLD)), 1)
    assert sums(store) == {(10, 7, 2): (2, 4.0, 10.0, 10.0)}


def test_current_rows_are_returned_without_comparing_the_first_load_again(spark, root):
    store = CurrentRowsAggregate(spark, f"{root}/rows", LESSON_DETAILS, "id", "updated_at", compact_every=4)
    assert store.state().isEmpty()
    store(lessons(spark, (1, 10, 7, DAY, 2.0, 1.0, OLD), (1, 10, 7, DAY, 2.0, 1.0, OLD), (2, 10, None, None, None, None, None),
                  (3, 10, 7, DAY, 2.0, 3.0, OLD), (None, 10, 7, DAY, 2.0, 4.0, OLD)), 0)
    assert not re.search("Exchange|Window", plan_text(store.state()))
    later = [lessons(spark, (1, 11, 7, DAY, 2.0, 6.0, NEW), (3, 11, 7, DAY, 2.0, 7.0, DAY), (4, 10, 7, DAY, 2.0, 8.0, OLD)),
             lessons(spark, (2, 10, None, None, None, 5.0, OLD), (4, 10, 7, DAY, 2.0, 9.0, NEW)), lessons(spark),
             lessons(spark, (1, 12, 7, DAY, 2.0, 0.0, OLD), (5, 10, 7, DAY, 2.0, 2.0, OLD))]
    expected = [{1: 6.0, 2: None, 3: 3.0, 4: 8.0}, {1: 6.0, 2: 5.0, 3: 3.0, 4: 9.0}, {1: 6.0, 2: 5.0, 3: 3.0, 4: 9.0},
                {1: 6.0, 2: 5.0, 3: 3.0, 4: 9.0, 5: 2.0}]
    for load, (landed, prices) in enumerate(zip(later, expected), 1):  # the fourth load in all writes every row again
        store(landed, load)
        assert sorted((r.id, r.price) for r in store.state().collect()) == sorted(prices.items())


def test_a_load_reads_stored_rows_once(spark, root, monkeypatch):
    store = summary_store(spark, "reads", root)
    store(lessons(spark, *[(i, 10, 7, DAY, 1.0, 1.0, OLD) for i in range(50)]), 0)
    stored, rows_read = store._stored, spark.sparkContext.accumulator(0)

    @F.udf("timestamp_ntz")
    def counted(version):
        rows_read.add(1)
        return version

    monkeypatch.setattr(store, "_stored", lambda: stored().withColumn("updated_at", counted("updated_at")))
    store(lessons(spark, *[(i, 11, 7, DAY, 1.0, 1.0, NEW) for i in range(50)]), 1)
    assert rows_read.value == 50
    assert sums(store) == {(11, 7, 2): (50, 50.0, 50.0, 50.0)}
