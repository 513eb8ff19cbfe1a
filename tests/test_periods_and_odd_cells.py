import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.params import Period
from tallyspark.plans.paysheet import typed_pay_sheet
from tallyspark.plans.periods import Periods
from tallyspark.sources.schemas import PAY_RECORDS
from tests.helpers import plan_text


def test_period_keys_count_the_end_day_at_midnight_only(spark):
    months = Periods([Period.month(2024, 1), Period.month(2024, 2)])
    stamps = [dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 31, 0, 0), dt.datetime(2024, 1, 31, 0, 0, 1),
              dt.datetime(2024, 2, 29, 0, 0), dt.datetime(2024, 3, 1, 0, 0), dt.datetime(2023, 12, 31, 23, 59)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    got = [r[0] for r in df.select(months.key(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), None, dt.date(2024, 2, 1), None, None]
    full = Periods([Period.month(2024, 1, whole_days=True), Period.month(2024, 2, whole_days=True)])
    whole = [r[0] for r in df.select(full.key(F.col("ts"))).collect()]
    assert whole[2] == dt.date(2024, 1, 1)


def test_overlapping_periods_are_refused():
    with pytest.raises(ValueError):
        Periods([Period(dt.date(2024, 1, 1), dt.date(2024, 1, 31)), Period(dt.date(2024, 1, 31), dt.date(2024, 2, 5))])
    with pytest.raises(ValueError):
        Period(dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_in_force_rows_per_period(spark):
    months = Periods([Period.month(2024, 1), Period.month(2024, 2)])
    df = spark.createDataFrame([(1, dt.date(2024, 1, 31)), (2, dt.date(2024, 2, 1)), (3, dt.date(2024, 3, 1))],
                               "k int, d date")
    got = sorted((r.k, r.pk) for r in months.in_force(df, "d").collect())
    assert got == [(1, dt.date(2024, 1, 1)), (1, dt.date(2024, 2, 1)), (2, dt.date(2024, 2, 1))]


def test_latest_row_in_force_per_period_is_sorted_before_it_is_repeated(spark):
    months = Periods([Period.month(2024, m) for m in (1, 2, 3)])
    rows = [("a", 1, dt.date(2023, 5, 1)), ("a", 2, dt.date(2024, 2, 10)), ("a", 3, dt.date(2024, 2, 10)),
            ("a", 4, dt.date(2024, 4, 1)), ("a", 5, None), (None, 6, dt.date(2024, 3, 31)), (None, 7, dt.date(2024, 3, 1))]
    df = months.latest_in_force(spark.createDataFrame(rows, "name string, k int, d date"), "name", "d", [F.col("k").desc()])
    assert sorted((r.pk.month, r.k) for r in df.collect()) == [(1, 1), (2, 3), (3, 3), (3, 6)]
    plan = plan_text(df)
    assert plan.index("Generate") < plan.index("Window") < plan.index("Sort"), plan


def test_odd_pay_cells(spark):
    # Made-up pay rows: a teacher code of spaces is kept; a lone dot in a money cell is an empty cell,
    # and a number with a letter cannot be read.
    rows = [("1", " ", "Lan", 1, "Partime", "B1", "2024-01-01", "100", "", "", "100",
             1.0, 1.0, 1.0, 1.0, "", "", ""),
            ("2", "GV2", "Minh", 2, "Partime", "B1", "2024-01-01", ".", "", "", "100",
             1.0, 1.0, 1.0, 1.0, "", "", ""),
            ("3", "GV3", "Mai", 3, "Partime", "B1", "2024-01-01", "12d", "", "", "100",
             1.0, 1.0, 1.0, 1.0, "", "", "")]
    typed, quarantine = typed_pay_sheet(spark.createDataFrame(rows, PAY_RECORDS))
    assert [(r.stt, r.luong_hop_dong) for r in typed.orderBy("stt").collect()] == [(1, 100.0), (2, None)]
    assert [(r.stt, r.failed_cells) for r in quarantine.collect()] == [("3", ["luong_hop_dong"])]
