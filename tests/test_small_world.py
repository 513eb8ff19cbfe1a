"""The payroll and revenue rules on a tiny hand-built centre, checked by hand-computed values.

All names, ids and amounts below are made up for the test.
"""

import datetime as dt
import os

import pytest

from tallyspark import jobs
from tallyspark.params import Period
from tallyspark.sources.schemas import ROSTER_CELLS, SCHEMAS

T = dt.datetime
PERIOD = Period(dt.date(2024, 5, 1), dt.date(2024, 5, 31))  # 27 working days (4 Sundays)


def _roster(pid, name, date, cells):
    row = {c: "" for c in ROSTER_CELLS}
    row.update(cells)
    return (pid, name, "Partime", date, *[row[c] for c in ROSTER_CELLS])


def _pay(stt, code, name, pid, mode, date, total, day, evening, weekend, assistant):
    return (stt, code, name, pid, mode, "B1", date, total, "0", "0", total, day, evening, weekend, assistant,
            "", "0", "22")


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("world"))
    rows = {
        "staff": [(1, "An", 1, T(2020, 1, 1)), (2, "Binh", 2, T(2020, 1, 1)), (3, "An", 2, T(2020, 1, 1)),
                  (4, "Dung", 1, T(2020, 1, 1)), (9, "Chi", None, T(2020, 1, 1))],
        "classes": [(10, "A", 1, 2, T(2020, 1, 1), None), (20, "B", 2, 4, T(2020, 1, 1), None),
                    (30, "C", None, 2, T(2020, 1, 1), None)],
        "pay_records": [
            _pay("1", "GV1", "An", 1, "Fulltime", "2024-01-01", "2.700.000", 100.0, 200.0, 300.0, 50.0),
            _pay("2", "GV2", "Binh", 2, "Partime", "2024-04-01", "0", 10.0, 20.0, 30.0, 5.0),
            _pay("3", "GV3", "An", 3, "Partime", "2024-04-01", "5.400.000", 1.0, 2.0, 3.0, 4.0),
            _pay("4", "GV9", "Chi", 9, "Fulltime", "2024-04-01", "1.000.000", 0.0, 0.0, 0.0, 0.0),
            _pay("6", "GV4", "Dung", 4, "Partime", "2024-04-01", "0", 1.0, 1.0, 1.0, 1.0),
            _pay("5", "GV1", "An", 1, "Fulltime", "2024-06-01", "9.999.000", 1.0, 1.0, 1.0, 1.0)],
        "rosters": [
            # An: Monday shift 1 'in', Monday shift 5 'out', Saturday shift 2 'out', Tuesday shift 1 blank.
            _roster(1, "An", "2024-01-01", {"t2_ca1": "0", "t2_ca5": "a", "t7_ca2": "a", "t3_ca1": ""}),
            # Binh: Monday shift 1 'out', Monday shift 2 'A' (not 'out').
            _roster(2, "Binh", "2024-01-01", {"t2_ca1": "a", "t2_ca2": "A"}),
            # Dung: Monday shift 1 holds other text, so the slot has no status.
            _roster(4, "Dung", "2024-01-01", {"t2_ca1": "x"})],
        "attendance": [
            # An (id 1), Monday 2024-05-06 06:35 -> shift 1 'in', 2 hours in class 10 (branch 1).
            (1, 1, 10, 2.0, 0, 1, T(2024, 5, 6, 6, 35), T(2024, 5, 6, 6, 35), 1, None, T(2024, 5, 6, 6, 35)),
            # An, Monday 18:10 -> shift 5 'out' (evening rate 200), 1.5 hours, class 20 (branch 2).
            (2, 1, 20, 1.5, 0, 1, T(2024, 5, 13, 18, 10), T(2024, 5, 13, 18, 10), 1, None, T(2024, 5, 13, 18, 10)),
            # An, Saturday 10:40 -> shift 2 'out' on a weekend (weekend rate 300), 1 hour, class 10.
            (3, 1, 10, 1.0, 0, 1, T(2024, 5, 11, 10, 40), T(2024, 5, 11, 10, 40), 1, None, T(2024, 5, 11, 10, 40)),
            # An, Monday 06:10 -> before the first shift: counts nowhere.
            (4, 1, 10, 9.0, 0, 1, T(2024, 5, 20, 6, 10), T(2024, 5, 20, 6, 10), 1, None, T(2024, 5, 20, 6, 10)),
            # An, Tuesday 06:40 -> blank slot: counts nowhere.
            (5, 1, 10, 7.0, 0, 1, T(2024, 5, 7, 6, 40), T(2024, 5, 7, 6, 40), 1, None, T(2024, 5, 7, 6, 40)),
            # Binh, Monday 06:45 assistant (phanloai 0) on an 'out' slot: day rate wins (10 x 2).
            (6, 2, 20, 2.0, 0, 0, T(2024, 5, 6, 6, 45), T(2024, 5, 6, 6, 45), 2, None, T(2024, 5, 6, 6, 45)),
            # Binh, Monday 10:45 on an 'A' cell: no status, assistant row -> assistant rate, but not 'out'.
            (7, 2, 20, 1.0, 0, 0, T(2024, 5, 6, 10, 45), T(2024, 5, 6, 10, 45), 2, None, T(2024, 5, 6, 10, 45)),
            # An (id 3, same name as id 1), Monday 06:50 'in' slot of the shared name, class 20: 1 hour.
            (8, 3, 20, 1.0, 0, 1, T(2024, 5, 27, 6, 50), T(2024, 5, 27, 6, 50), 3, None, T(2024, 5, 27, 6, 50)),
            # An, end day 31 May at 09:00: after midnight of the end day, outside the period.
            (9, 1, 10, 4.0, 0, 1, T(2024, 5, 31, 9, 0), T(2024, 5, 31, 9, 0), 1, None, T(2024, 5, 31, 9, 0)),
            # Dung, Monday 07:00 on the slot without status: reaches neither pay part.
            (10, 4, 10, 3.0, 0, 1, T(2024, 5, 6, 7, 0), T(2024, 5, 6, 7, 0), 4, None, T(2024, 5, 6, 7, 0)),
            # An, an older version of check-in 2 with other hours: superseded.
            (2, 1, 20, 8.0, 0, 1, T(2024, 5, 13, 18, 10), T(2024, 5, 13, 18, 10), 1, None, T(2024, 5, 13, 18, 0))],
        "lesson_details": [
            (100, 500, 10, 1, T(2024, 5, 2, 9, 0), 2.0, 1000.0, T(2024, 5, 2, 9, 0), T(2024, 5, 2, 9, 0)),
            (101, 500, 20, 1, T(2024, 5, 3, 9, 0), 2.0, 3000.0, T(2024, 5, 3, 9, 0), T(2024, 5, 3, 9, 0)),
            (102, 500, 20, None, T(2024, 5, 3, 9, 0), 2.0, 7000.0, T(2024, 5, 3, 9, 0), T(2024, 5, 3, 9, 0)),
            (103, 500, 10, 1, T(2024, 5, 31, 9, 0), 2.0, 500.0, T(2024, 5, 31, 9, 0), T(2024, 5, 31, 9, 0)),
            (104, 500, 30, 2, T(2024, 5, 4, 9, 0), 2.0, None, T(2024, 5, 4, 9, 0), T(2024, 5, 4, 9, 0)),
            (100, 500, 10, 1, T(2024, 5, 2, 9, 0), 2.0, 99.0, T(2024, 5, 2, 9, 0), T(2024, 5, 1, 9, 0))],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_shift_rules_and_blank_slots(spark, world):
    hours = {(r.staff_id, r.shift, r.weekday): r.hours for r in jobs.attendance_hours(spark, world, PERIOD).collect()}
    assert hours[(1, 1, 0)] == 2.0 and hours[(1, 5, 0)] == 1.5 and hours[(1, 2, 5)] == 1.0
    assert (1, None, 0) not in hours and not any(h == 4.0 for h in hours.values())
    detail = {(r.id_gg, r.shift, r.weekday): r.pay for r in jobs.overtime_detail(spark, world, PERIOD).collect()}
    assert detail == {(1, 5, 0): 300.0, (1, 2, 5): 300.0, (2, 1, 0): 20.0}
    assistant = {r.id_gg: (r.assistant_hours, r.assistant_pay)
                 for r in jobs.assistant_pay_person(spark, world, PERIOD).collect()}
    assert assistant == {2: (1.0, 5.0)}
    reasons = {r.reason: r.rows for r in jobs.unpaid_attendance_hours(spark, world, PERIOD).collect()}
    assert reasons["no_shift"] == 1 and reasons["no_roster_slot"] == 1


def test_salary_split_and_shared_staff(spark, world):
    # The roster row for the name "An" carries staff id 1, so only id 1's hours meet a slot;
    # the second "An" (id 3) gets no hour part.
    alloc = {(r.part, r.id_gg, r.lop_cn): r.allocated
             for r in jobs.salary_allocation(spark, world, PERIOD, exclude_names=[], shared_names=["Chi"]).collect()}
    assert alloc[("hours", 1, 1)] == 2700000.0
    assert ("hours", 3, 2) not in alloc
    assert {k[2]: v for k, v in alloc.items() if k[0] == "shared"} == {1: 260000.0, 2: 260000.0, 3: 180000.0,
                                                                       5: 300000.0}
    by_id = {(r.part, r.id_gg, r.lop_cn): r.allocated
             for r in jobs.salary_allocation_by_id(spark, world, PERIOD, central_ids=[9]).collect()}
    assert by_id[("hours", 1, 1)] == 2700000.0
    assert {k[2] for k in by_id if k[0] == "shared"} == {1, 2, 3, 5}


def test_revenue_end_day_and_missing_teacher(spark, world):
    plain = {r.lop_cn: r.revenue for r in jobs.revenue_branch(spark, world, PERIOD).collect()}
    whole = {r.lop_cn: r.revenue for r in jobs.revenue_branch_whole_days(spark, world, PERIOD).collect()}
    # The corrected version of lesson 100 (1000) wins; the row without teacher counts nowhere;
    # the 31 May lesson counts only with whole days; class 30 has no branch.
    assert plain == {1: 1000.0, 2: 3000.0}
    assert whole == {1: 1500.0, 2: 3000.0}
    person = {r.staff_id: r.revenue for r in jobs.revenue_person(spark, world, PERIOD).collect()}
    assert person == {1: 4000.0, 2: 0.0}


def test_flagship_joins_parts_inner(spark, world):
    rows = {r.lop_cn: r for r in jobs.cost_revenue_ratio_branch(
        spark, world, PERIOD, exclude_names=[], shared_names=["Chi"]).collect()}
    # Branch 1: An's hour part 2,700,000 + shared 260,000; overtime 300 (weekend); revenue 1000.
    # Branch 2: shared 260,000; overtime 1.5 h x 200 (evening) + 2 h x 10 (day); revenue 3000.
    assert set(rows) == {1, 2}
    assert rows[1].fixed_salary == 2960000.0 and rows[1].overtime_pay == 300.0
    assert rows[1].cost_revenue_pct == round((2960000.0 + 300.0) / 1000.0 * 100, 2)
    assert rows[2].fixed_salary == 260000.0 and rows[2].overtime_pay == 320.0


def test_teacher_totals_only_for_teachers_with_cost_or_revenue(spark, world):
    rows = {r.id_gg: (r.cost, r.revenue) for r in jobs.teacher_cost_revenue_all(
        spark, world, PERIOD, exclude_names=[], shared_names=["Chi"]).collect()}
    assert set(rows) == {1, 2, 9}
    assert rows[1] == (2700000.0 + 600.0, 4000.0) and rows[2] == (20.0, 0.0) and rows[9] == (1000000.0, 0.0)
    reasons = {r.reason: r.rows for r in jobs.unpaid_attendance_hours(spark, world, PERIOD).collect()}
    assert reasons["blank_slot"] == 3  # An on a blank cell, Binh on an "A" cell, Dung on an "x" cell


def test_back_pay_counts_what_arrived_after_the_payment(spark, world):
    # Paid on 12 May: An's Saturday hour (300) and Binh's Monday (20) were known, An's 1.5 evening hours (300) were not.
    rows = {r.id_gg: (r.ho_va_ten, r.paid_hours, r.due_hours, r.paid, r.due, r.back_pay)
            for r in jobs.overtime_back_pay(spark, world, PERIOD, dt.date(2024, 5, 12)).collect()}
    assert rows == {1: ("An", 1.0, 2.5, 300.0, 600.0, 300.0), 2: ("Binh", 2.0, 2.0, 20.0, 20.0, 0.0)}
    settled = jobs.overtime_back_pay(spark, world, PERIOD, dt.date(2024, 7, 1)).collect()
    assert len(settled) == 2 and all(r.back_pay == 0 for r in settled)


def test_restatement_tells_late_from_corrected(spark, world):
    # Before 2 May nothing was taught; before 3 May lesson 100 counts 1000, which no later version changes.
    assert jobs.revenue_restatement_month(spark, world, dt.date(2024, 5, 2)).count() == 0
    row, = jobs.revenue_restatement_month(spark, world, dt.date(2024, 5, 3)).collect()
    assert tuple(row) == (1, dt.date(2024, 5, 1), 1000.0, 1000.0, 0.0, 0.0)


def test_checkins_meet_lessons_by_class_and_day(spark, world):
    rows = {(r.lop_id, r.day.day): (r.checkins, r.lesson_rows, r.finding)
            for r in jobs.checkin_lesson_reconciliation(spark, world).collect()}
    assert rows[(10, 31)] == (1, 1, "matched") and rows[(20, 3)] == (0, 2, "no_checkin") and rows[(20, 6)] == (2, 0, "no_lesson")
    assert sum(r[0] for r in rows.values()) == 10 and sum(r[1] for r in rows.values()) == 5


def test_chart_points_have_names_positions_and_labels(spark, world):
    points = jobs.ratio_chart_series(spark, world, PERIOD, 1, [], ["Chi"], {1: "North"}).collect()
    branches = sorted((r.position, r.category, r.value, r.label) for r in points if r.chart == "branch")
    # 2,960,300 against 1000, and 260,320 against 3000.
    assert branches == [(1, "North", 296030.0, "296030.00%"), (2, "2", 8677.33, "8677.33%")]
    # An earns 600 beside a salary of 2,700,000.
    assert [(r.position, r.category, r.value, r.label) for r in points if r.chart == "overtime"] == [(1, "An", 0.02, "0.02")] * 2


def test_class_margin_spreads_salaries_by_rostered_hours(spark, world):
    # An's 2,700,000 go to class 10, the only one taught in rostered hours.
    # Out of hours: 300 for class 10 on Saturday; 300 (evening) and Binh's 20 for class 20.
    rows = {r.lop_id: tuple(r)[1:] for r in jobs.class_margin(spark, world, PERIOD, [9]).collect()}
    assert rows == {10: (1, 1500.0, 300.0, 2_700_000.0, -2_698_800.0), 20: (2, 10_000.0, 320.0, 0.0, 9_680.0),
                    30: (None, 0.0, 0.0, 0.0, 0.0)}
    central = {r.lop_id: r.fixed_salary for r in jobs.class_margin(spark, world, PERIOD, [1]).collect()}
    assert central == {10: 0.0, 20: 0.0, 30: 0.0}
