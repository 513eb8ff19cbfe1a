from pyspark.sql import functions as F

from tallyspark.operators.grouping import densified, group_strict, with_grand_total
from tallyspark.operators.latest import latest_per_key
from tallyspark.operators.membership import possible_members
from tallyspark.operators.names import restrict
from tallyspark.operators.reshape import allocate_shares, unpivot_cells


def test_latest_per_key_breaks_ties_and_groups_nulls(spark):
    df = spark.createDataFrame([(1, "2024-01-02", 5), (1, "2024-01-02", 7), (1, "2024-01-01", 9),
                                (None, "2024-01-01", 1), (None, "2024-01-03", 2)], "k int, d string, s int")
    got = sorted(latest_per_key(df, ["k"], [F.col("d").desc(), F.col("s").desc()]).collect(),
                 key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.d, r.s) for r in got] == [(1, "2024-01-02", 7), (None, "2024-01-03", 2)]


def test_group_strict_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 2.0), (None, 3.0), (1, None)], "k int, v double")
    got = group_strict(df, ["k"], F.sum("v").alias("v")).collect()
    assert [(r.k, r.v) for r in got] == [(1, 2.0)]


def test_grand_total_row(spark):
    df = spark.createDataFrame([("1", 2.0, 3), ("2", 5.0, 4)], "b string, x double, n bigint")
    got = {r.b: (r.x, r.n) for r in with_grand_total(df, "b", ["x", "n"]).collect()}
    assert got == {"1": (2.0, 3), "2": (5.0, 4), "Grand total": (7.0, 7)}


def test_densified_fills_gaps_and_keeps_amounts(spark):
    df = spark.createDataFrame([(1, 2, 5.0), (5, 1, 0.5), (5, 3, None)], "k int, m int, v double")
    got = densified(df, "k", "m", F.sequence(F.lit(1), F.lit(3)), "v").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0.0), (1, 2, 5.0), (1, 3, 0.0), (5, 1, 0.5), (5, 2, 0.0), (5, 3, 0.0)]


def test_possible_members_keep_all_members_and_few_others(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("k"))
    members = rows.where("k IS NULL OR k % 100 = 7")
    kept = {r.k for r in possible_members(rows, "k", members, "k").collect()}
    assert {r.k for r in members.collect()} <= kept and len(kept) < 250
    # With one cell of 64 bits, more members than bits let nearly everything through, and never lose one.
    assert possible_members(rows, "k", rows, "k", cells=1).count() == 20_000
    assert possible_members(rows, "k", members.limit(0), "k").isEmpty()


def test_unpivot_cells_keeps_nulls(spark):
    df = spark.createDataFrame([(7, "a", None)], "p int, c1 string, c2 string")
    got = unpivot_cells(df, ["p"], [("c1", {"n": 1}), ("c2", {"n": 2})], "v").collect()
    assert sorted((r.p, r.n, r.v) for r in got) == [(7, 1, "a"), (7, 2, None)]


def test_allocate_shares_sums_to_value(spark):
    df = spark.createDataFrame([(1, 1000.0)], "id int, v double")
    got = allocate_shares(df, "v", [(1, 0.26), (2, 0.26), (3, 0.18), (5, 0.30)], "b", "a").collect()
    assert sorted(r.b for r in got) == [1, 2, 3, 5]
    assert abs(sum(r.a for r in got) - 1000.0) < 1e-9


def test_restrict_by_list_and_by_table_keeps_null_when_dropping(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "n string")
    names = spark.createDataFrame([("x",)], "name string")
    assert sorted(r.n for r in restrict(df, "n", ["x"], keep=True).collect()) == ["x"]
    assert sorted((r.n or "") for r in restrict(df, "n", ["x"], keep=False).collect()) == ["", "y"]
    assert sorted(r.n for r in restrict(df, "n", names, keep=True).collect()) == ["x"]
    assert sorted((r.n or "") for r in restrict(df, "n", names, keep=False).collect()) == ["", "y"]
    assert sorted((r.n or "") for r in restrict(df, "n", [], keep=False).collect()) == ["", "x", "y"]


def test_pivot_adds_up_unlisted_values(spark):
    from tallyspark.operators.reshape import pivot_listed
    df = spark.createDataFrame([("d1", 1, 2.0), ("d1", 1, 3.0), ("d1", 2, 4.0), ("d2", 6, 9.0), ("d3", 2, 1.0)],
                               "day string, b int, v double")
    got = {r.day: (r.b_1, r.b_2, r.b_other) for r in pivot_listed(df, "day", "b", [1, 2], "v", "b_").collect()}
    assert got == {"d1": (5.0, 4.0, None), "d2": (None, None, 9.0), "d3": (None, 1.0, None)}


def test_grand_total_of_no_rows_is_zero(spark):
    none = spark.createDataFrame([], "b string, x double, n long")
    assert [tuple(r) for r in with_grand_total(none, "b", ["x", "n"]).collect()] == [("Grand total", 0.0, 0)]


def test_name_lists_are_told_apart(spark):
    from tallyspark.plans.history import names_key
    tables = [spark.createDataFrame([(n,) for n in names], "name string") for names in (["Lan"], ["Minh"], ["Minh", "Minh"])]
    keys = [names_key(x) for x in (None, [], ["Lan"], *tables)]
    assert len(set(keys)) == 5 and keys[4] == keys[5]
