import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.calendar import (day_part_of, shift_of, weekday, weekend_label, workdays,
                                           workdays_between)
from tallyspark.functions.numeric import percent, percent_text, round_half_even, thousands_text


def test_round_half_even_two_digits(spark):
    cases = [(0.5, 0.5), (1.5, 1.5), (2.5, 2.5), (1.005, 1.0), (1.015, 1.01), (2.675, 2.68),
             (0.285, 0.28), (-2.5, -2.5)]
    df = spark.createDataFrame([(x,) for x, _ in cases], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [y for _, y in cases]


def test_round_half_even_whole_units(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even(F.col("x"))).collect()] == [0.0, 2.0, 2.0, -0.0, None]


@pytest.mark.parametrize("clock,shift,part", [
    ("05:59", None, "Tối"), ("06:00", None, "Sáng"), ("06:29", None, "Sáng"), ("06:30", 1, "Sáng"),
    ("10:29", 1, "Sáng"), ("10:30", 2, "Sáng"), ("13:30", 3, "Sáng"), ("15:30", 4, "Sáng"),
    ("17:59", 4, "Sáng"), ("18:00", 5, "Tối"), ("19:29", 5, "Tối"), ("19:30", 6, "Tối"),
    ("23:59", 6, "Tối"), ("00:00", None, "Tối")])
def test_clock_classes(spark, clock, shift, part):
    ts = dt.datetime.combine(dt.date(2024, 5, 6), dt.time.fromisoformat(clock))
    row = spark.createDataFrame([(ts,)], "ts timestamp_ntz").select(
        shift_of(F.col("ts")), day_part_of(F.col("ts"))).first()
    assert (row[0], row[1]) == (shift, part)


def test_weekday_and_weekend(spark):
    days = [dt.datetime(2024, 5, 6) + dt.timedelta(days=i) for i in range(7)]  # Monday .. Sunday
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    rows = df.select(weekday(F.col("ts")).alias("w")).select("w", weekend_label(F.col("w"))).collect()
    assert [r[0] for r in rows] == list(range(7))
    assert [r[1] for r in rows] == ["weekdays"] * 5 + ["weekend"] * 2


def test_workdays_closed_form_matches_counting(spark):
    start = dt.date(2023, 12, 20)
    pairs = [(start + dt.timedelta(days=a), start + dt.timedelta(days=a + n))
             for a in range(0, 15, 2) for n in range(-2, 40, 3)]
    brute = [sum(1 for i in range((b - a).days + 1) if (a + dt.timedelta(i)).weekday() != 6) for a, b in pairs]
    assert [workdays_between(a, b) for a, b in pairs] == brute
    df = spark.createDataFrame(pairs, "a date, b date")
    assert [r[0] for r in df.select(workdays(F.col("a"), F.col("b"))).collect()] == brute


def test_percent_is_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 3.0), (None, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [None, 33.33, None]


def test_number_text(spark):
    df = spark.createDataFrame([(1234567.5,), (2.5,), (-1234.4,), (12.5,), (1234.567,), (0.125,)], "x double")
    rows = df.select(thousands_text(F.col("x")), percent_text(F.col("x"))).collect()
    assert [r[0] for r in rows] == ["1,234,568", "2", "-1,234", "12", "1,235", "0"]
    assert [r[1] for r in rows] == ["1234567.50%", "2.50%", "-1234.40%", "12.50%", "1234.57%", "0.12%"]
