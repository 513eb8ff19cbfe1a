"""Schedules, double claims, cohorts and id repair on a few hand-made rows, checked by hand-computed values.

All names, ids and amounts are made up for the test.
"""

import datetime as dt
import glob
import os
from collections import Counter

import pytest

from tallyspark import jobs
from tallyspark.params import Period
from tallyspark.sources.schemas import ROSTER_CELLS, SCHEMAS

T = dt.datetime
OLD = T(2020, 1, 1)


def _checkin(id_, teacher, lop, hours, start):
    return (id_, teacher, lop, hours, 0, 1, start, start, 1, None, start)


def _pay(code, name, pid):
    return ("1", code, name, pid, *[None] * 14)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("teaching"))
    rows = {
        "staff": [(1, "An", 1, OLD), (2, "Binh  Le", 1, OLD), (3, "Chi", 1, OLD), (4, "Chi", 2, OLD), (5, "", 1, OLD)],
        "classes": [(10, "A", 1, 2, OLD, None), (20, "B", 2, 4, OLD, None), (30, "C", 1, 3, OLD, None), (40, "D", None, 2, OLD, None)],
        # Class 10 on Mondays, twice a day, and on Wednesdays from 15 May; class 30 does not run.
        "class_schedules": [(1, 10, 1, 0, 1, OLD), (2, 10, 1, 0, 2, OLD), (3, 10, 1, 2, 1, T(2024, 5, 15, 18, 0)), (4, 30, 1, 0, 1, OLD)],
        "attendance": [
            # Three at the same time; two that only touch; two that overlap by half an hour past midnight.
            _checkin(1, 1, 10, 2.0, T(2024, 5, 6, 8, 0)), _checkin(2, 1, 20, 2.0, T(2024, 5, 6, 8, 0)),
            _checkin(3, 1, 10, 2.0, T(2024, 5, 6, 8, 0)),
            _checkin(4, 2, 10, 1.5, T(2024, 5, 7, 8, 0)), _checkin(5, 2, 10, 1.0, T(2024, 5, 7, 9, 30)),
            _checkin(6, 99, 40, 2.0, T(2024, 5, 31, 23, 0)), _checkin(7, 99, 40, 1.0, T(2024, 5, 31, 23, 30)),
            _checkin(8, 99, 40, -1.0, T(2024, 5, 31, 23, 30))],
        "students": [(1, "S", OLD, None), (2, "T", OLD, None), (3, "gone", OLD, OLD), (737, "test", OLD, None)],
        "contracts": [(100 + i, i, None, 1, 1, None, None, None, None, None, None, OLD, OLD, None) for i in (1, 2, 3, 737)],
        "lesson_details": [
            (i, 100 + student, lop, None, day, 1.0, price, day, day) for i, (student, lop, day, price) in enumerate([
                (1, 10, T(2023, 12, 31, 23), 5.0), (1, 10, T(2024, 2, 1), 7.0), (1, 30, T(2024, 2, 2), None), (2, 10, T(2023, 12, 1), 1.0),
                (1, 20, T(2024, 2, 1), 2.0), (3, 10, T(2024, 1, 1), 9.0), (737, 10, T(2024, 1, 1), 9.0), (2, 40, T(2024, 1, 1), 9.0)])],
        "pay_records": [_pay("G1", " An ", None), _pay("G1", " An ", None), _pay("G2", "Binh Le", None), _pay("G3", "Chi", None),
                        _pay("", "An", None), _pay("G4", "Nobody", None), _pay("G5", "An", 77), _pay("G6", " ", None), _pay("G7", None, None)],
        "rosters": [(None, "An", "Fulltime", "2024-01-01", *["0"] * len(ROSTER_CELLS)), (8, "Chi", None, None, *[None] * len(ROSTER_CELLS))],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_overlapping_checkins_are_claimed_twice(spark, world):
    rows = {r.giaovien: tuple(r)[1:] for r in jobs.double_claimed_hours(spark, world).collect()}
    assert rows == {1: (dt.date(2024, 5, 6), 3, 6.0, 2.0, 4.0), 99: (dt.date(2024, 5, 31), 2, 3.0, 2.0, 1.0)}


def test_schedule_against_days_taught(spark, world):
    got = jobs.schedule_fulfilment_month(spark, world, Period(dt.date(2024, 5, 1), dt.date(2024, 6, 3))).collect()
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    # Class 10 in May: four Mondays, three Wednesdays from the 15th on; taught on Monday 6 and Tuesday 7.
    assert sorted(tuple(r) for r in got if r.lop_id == 10) == [(10, may, 1, 7, 1, 6, 1), (10, june, 1, 1, 0, 1, 0)]
    assert sorted(tuple(r) for r in got if r.lop_id != 10) == [(20, may, 2, 0, 0, 0, 1), (40, may, None, 0, 0, 0, 1)]


def test_cohorts_by_branch_and_age(spark, world):
    december, february = dt.date(2023, 12, 1), dt.date(2024, 2, 1)
    assert sorted(tuple(r) for r in jobs.student_cohort_revenue(spark, world).collect()) == [
        (1, december, 0, 2, 1.0, 6.0), (1, december, 2, 1, 0.5, 7.0), (2, february, 0, 1, 1.0, 2.0)]


def test_missing_staff_ids_are_filled_in_by_name(spark, world, tmp_path):
    report = jobs.staff_id_repair(spark, world, root=str(tmp_path)).collect()
    assert sorted(tuple(r) for r in report) == [
        ("pay_records", "", 1, 0, None), ("pay_records", "An", 2, 1, 1), ("pay_records", "Binh Le", 1, 1, 2),
        ("pay_records", "Chi", 1, 2, None), ("pay_records", "Nobody", 1, 0, None), ("rosters", "An", 1, 1, 1)]
    for sheet, ids in (("pay_records", {"G1": 1, "G2": 2, "G5": 77}), ("rosters", {"An": 1, "Chi": 8})):
        path, = glob.glob(f"{tmp_path}/staff_id_repair/*/*/{sheet}")
        before = [r.asDict() for r in spark.read.parquet(f"{world}/{sheet}.parquet").collect()]
        key = "ma_giao_vien" if sheet == "pay_records" else "ho_va_ten"
        expected = Counter(tuple({**r, "id_gg": ids.get(r[key])}.items()) for r in before)
        assert Counter(tuple(r.asDict().items()) for r in spark.read.parquet(path).collect()) == expected
