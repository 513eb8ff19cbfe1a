"""Tables stored by month, the day summary, student sketches and the month close."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.params import Period
from tallyspark.plans import lesson_days, revenue
from tallyspark.plans.payroll import Payroll, central_staff_ids
from tallyspark.plans.month_close import CLOSED
from tallyspark.plans.student_sketches import students_over_months
from tallyspark.sources.months import MonthlyTable, refresh
from tallyspark.sources.schemas import LESSON_DETAILS
from tallyspark.sources.tables import Sources, current_versions_where
from tests.helpers import data_dir, duck, plan_text, same_rows

T = dt.datetime
MAY, JUNE, JULY = (dt.date(2024, m, 1) for m in (5, 6, 7))


def lesson(i, day, price, version, lop=10):
    return i, 500, lop, 1, day, 2.0, price, day, version


def files(table, month):
    top = f"{table.path}/data/_month={month}"
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(top) for f in names}


def test_refresh_rewrites_only_changed_months(spark, root):
    table = MonthlyTable(spark, f"{root}/lessons", LESSON_DETAILS)
    old, new = T(2024, 5, 1), T(2024, 8, 1)
    first = [lesson(1, T(2024, 5, 2), 1.0, old), lesson(2, T(2024, 6, 2), 1.0, old), lesson(3, T(2024, 7, 2), 1.0, old)]
    assert refresh(table, spark.createDataFrame(first, LESSON_DETAILS)).count() == 3
    july = files(table, JULY)
    # Lesson 2 moves to May and leaves June empty; 4 is new and sent twice; 3 arrives again in an older version.
    landed = [lesson(2, T(2024, 5, 9), 5.0, new), lesson(4, T(2024, 5, 3), 2.0, new), lesson(4, T(2024, 5, 3), 2.0, new),
              lesson(1, T(2024, 5, 2), 7.0, new), lesson(3, T(2024, 7, 2), 9.0, T(2024, 4, 1)), lesson(None, T(2024, 7, 2), 9.0, new)]
    report = {r[0]: tuple(r)[1:] for r in refresh(table, spark.createDataFrame(landed, LESSON_DETAILS)).collect()}
    assert report == {MAY: (1, 3, 1, 1, 1, 0), JUNE: (1, 0, 0, 0, 0, 1)}
    assert {(r.id, r.date_created.month, r.price) for r in table.read().collect()} == {(1, 5, 7.0), (2, 5, 5.0), (4, 5, 2.0), (3, 7, 1.0)}
    assert files(table, JULY) == july and july
    assert refresh(table, spark.createDataFrame(landed, LESSON_DETAILS)).isEmpty()
    assert [r.id for r in table.read(JULY, dt.date(2024, 7, 31)).collect()] == [3]


def test_refresh_shuffles_full_rows_once_before_they_are_stored(spark, root, monkeypatch):
    plans, frame = [], type(spark.range(1))
    kept = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df: plans.append(plan_text(df)) or kept(df))
    table = MonthlyTable(spark, f"{root}/lessons", LESSON_DETAILS)
    for price, version in ((1.0, T(2024, 5, 1)), (2.0, T(2024, 8, 1))):
        refresh(table, spark.createDataFrame([lesson(i, T(2024, 5, 2), price, version) for i in range(9)], LESSON_DETAILS))
    shuffled = [re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan) for plan in plans]
    assert [sum(columns.count("#") >= len(LESSON_DETAILS) for columns in plan) for plan in shuffled] == [1, 1]
    assert len(shuffled[0]) == 1  # the first refresh has nothing to look up
    assert {r.price for r in table.read().collect()} == {2.0}


def test_refresh_with_missing_versions_and_dates(spark, root):
    table = MonthlyTable(spark, f"{root}/lessons", LESSON_DETAILS)
    old, new, undated = T(2024, 5, 1), T(2024, 8, 1), dt.date(1900, 1, 1)
    assert refresh(table, spark.createDataFrame([], LESSON_DETAILS)).isEmpty() and table.read().isEmpty()
    first = [lesson(1, T(2024, 5, 2), 1.0, None), lesson(2, None, 2.0, old), lesson(2, None, 2.0, old), lesson(3, T(2024, 5, 2), None, old),
             lesson(3, T(2024, 6, 2), 9.0, None), lesson(None, T(2024, 5, 2), 4.0, old)]
    assert {tuple(r) for r in refresh(table, spark.createDataFrame(first, LESSON_DETAILS)).collect()} == {
        (undated, 0, 1, 1, 0, 0, 0), (MAY, 0, 1, 1, 0, 0, 0)}
    later = [lesson(1, T(2024, 5, 2), 1.0, None), lesson(2, T(2024, 5, 3), 5.0, new), lesson(3, T(2024, 5, 2), 7.0, None)]
    assert {tuple(r) for r in refresh(table, spark.createDataFrame(later, LESSON_DETAILS)).collect()} == {
        (undated, 1, 0, 0, 0, 0, 1), (MAY, 1, 2, 0, 0, 1, 0)}
    assert {(r.id, r.price) for r in table.read().collect()} == {(2, 5.0), (3, None)}


def test_month_refresh_can_be_repeated_and_starts_anywhere(spark, root):
    base = data_dir("sf0.001")
    first, again = (sorted(jobs.lesson_month_refresh(spark, base, root=root).collect()) for _ in range(2))
    assert first == again and first
    assert jobs.lesson_month_refresh(spark, base, dt.date(2030, 1, 1), root=root).isEmpty()
    everything = jobs.lesson_month_refresh(spark, base, dt.date(2000, 1, 1), root=root).collect()
    count = duck(base).execute("SELECT count(DISTINCT id) FROM lesson_details").fetchone()[0]
    assert sum(r.added for r in everything) == sum(r.rows_after for r in everything) == count


def test_stored_months_are_read_by_partition(spark, root):
    base = data_dir("sf0.001")
    jobs.source_snapshot_refresh(spark, base, root=root)
    stored = Sources.from_snapshots(spark, base, root)
    rows = stored.during("lesson_details", Period(MAY, dt.date(2024, 5, 31)))
    assert any(line.startswith("PartitionFilters") and "_month" in line for line in plan_text(rows).splitlines())
    months = {f.split("_month=")[1][:10] for r in rows.select(F.input_file_name()).distinct().collect() for f in r}
    assert months == {"2024-05-01"}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["lesson_details", "attendance"])
def test_rows_of_a_period_are_the_current_rows_filtered(spark, size, name):
    src = Sources(spark, data_dir(size))
    for period in (Period(MAY, dt.date(2024, 5, 31)), Period(dt.date(2022, 1, 1), dt.date(2024, 12, 31), True), Period(MAY, MAY)):
        found = src.during(name, period)
        wanted = src.current(name).where(f"date_created >= '{period.start}' AND date_created "
                                         + (f"< date_add('{period.end}', 1)" if period.whole_days else f"<= '{period.end}'"))
        ok, msg = same_rows(found.collect(), wanted.collect())
        assert ok, (period, msg)


def test_a_version_that_left_the_period_takes_its_row_along(spark):
    old, new = T(2024, 5, 1), T(2024, 8, 1)
    rows = [lesson(1, T(2024, 5, 2), 1.0, old), lesson(1, T(2024, 6, 2), 1.0, new), lesson(2, T(2024, 6, 3), 1.0, old),
            lesson(2, T(2024, 5, 3), 3.0, new), lesson(3, T(2024, 5, 4), 1.0, old), lesson(3, T(2024, 5, 4), 2.0, new)]
    table = spark.createDataFrame(rows, LESSON_DETAILS)
    got = current_versions_where(table, "id", "updated_at", F.col("date_created") < "2024-06-01").collect()
    assert {(r.id, r.price) for r in got} == {(2, 3.0), (3, 2.0)}


@pytest.mark.parametrize("report", [jobs.revenue_branch, jobs.attendance_hours])
def test_period_reports_filter_in_the_scan(spark, report):
    plan = report(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "updated_at" in line]
    inside = [s for s in scans if "GreaterThanOrEqual(date_created,2024-05-01" in s]
    # All other rows are read by id, version and date only.
    others = [s.split("ReadSchema: ")[1] for s in scans if s not in inside]
    assert inside and others and all(s.count(":") == 3 for s in others), plan


def test_day_summary_does_not_depend_on_how_lessons_arrive(spark, root):
    base = data_dir("sf0.001")
    raw = spark.read.schema(LESSON_DETAILS).parquet(f"{base}/lesson_details.parquet")
    whole, parts = (lesson_days.summary_store(spark, name, root) for name in ("whole", "parts"))
    whole(raw, 0)
    for i, part in enumerate([raw.where("id % 3 = 2"), raw.orderBy("updated_at").where("id % 3 <> 2 OR price > 5e5"), raw.where("id % 3 = 1")]):
        parts(part, i)
    assert sorted(map(str, whole.result().collect())) == sorted(map(str, parts.result().collect()))


def test_revenue_from_the_day_summary_equals_revenue_from_lessons(spark):
    src = Sources(spark, data_dir("sf0.01"))
    summary = src.with_lesson_days(lesson_days.summed(src.lessons))
    for period in (Period(MAY, dt.date(2024, 5, 31)), Period(MAY, dt.date(2024, 7, 15), True)):
        for report in (revenue.revenue_branch, revenue.revenue_person_branch, revenue.revenue_daily_by_branch, revenue.revenue_monthly_by_year):
            assert sorted(map(str, report(summary, period).collect())) == sorted(map(str, report(src, period).collect()))


def test_revenue_does_not_depend_on_the_order_of_rows(spark):
    src = Sources(spark, data_dir("sf0.01"))
    other = Sources(spark, data_dir("sf0.01"))
    other._raw["lesson_details"] = src.raw("lesson_details").repartition(13, "price")
    period = Period(dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    assert sorted(revenue.revenue_branch(src, period).collect()) == sorted(revenue.revenue_branch(other, period).collect())


def test_students_over_months_are_close_to_exact_counts(spark, root):
    base = data_dir("sf0.01")
    got = {n: {(r.lop_cn, r.month): r.students for r in jobs.approx_students_rolling(spark, base, n, root=root).collect()} for n in (1, 4, 99)}
    taught = duck(base).execute("""
        WITH l AS (SELECT * FROM lesson_details QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
             c AS (SELECT * FROM contracts QUALIFY row_number() OVER (PARTITION BY ketoan_id ORDER BY updated_at DESC) = 1)
        SELECT DISTINCT lop_cn, year(date_created) * 12 + month(date_created) - 1, hv_id
        FROM l JOIN classes USING (lop_id) JOIN c USING (ketoan_id) WHERE lop_cn IS NOT NULL""").fetchall()
    for n, rows in got.items():
        for (branch, month), students in rows.items():
            at = month.year * 12 + month.month - 1
            exact = len({s for b, m, s in taught if b == branch and at - n < m <= at})
            assert abs(students - exact) <= 0.05 * exact
        assert {k[0] for k in rows} == {b for b, *_ in taught}
        assert len(rows) == sum(max(m for b, m, _ in taught if b == x) - min(m for b, m, _ in taught if b == x) + 1 for x in {b for b, *_ in taught})


def test_months_without_students_count_none(spark):
    taught = spark.createDataFrame([(1, dt.date(2024, 1, 1), 7), (1, dt.date(2024, 4, 1), 8)], "lop_cn int, month date, hv_id long")
    sketches = taught.groupBy("lop_cn", "month").agg(F.hll_sketch_agg("hv_id").alias("students"))
    assert [r.students for r in students_over_months(sketches, 2).orderBy("month").collect()] == [1, 1, 0, 1]
    with pytest.raises(ValueError):
        students_over_months(sketches, 0)


def test_month_close_adds_up_and_replaces_only_its_month(spark, root):
    base = data_dir("sf0.01")
    src = Sources(spark, base)
    may = jobs.branch_month_close(spark, base, MAY, root=root).collect()
    june = jobs.branch_month_close(spark, base, JUNE, root=root).collect()
    payroll = Payroll(src, Period.month(2024, 5))
    salaries = sum(r.salary_prorated for r in payroll.prorated.collect())
    assert abs(sum(r.fixed_salary for r in may) - salaries) < 1 and len({r.branch for r in may}) == len(may)
    whole = {r.lop_cn: r.revenue for r in jobs.revenue_branch_whole_days(spark, base, Period.month(2024, 5)).collect()}
    assert all(abs(r.attendance_revenue - whole.get(r.branch, 0)) < 1e-3 for r in may)
    assert all(abs(r.result - (r.attendance_revenue + r.transfer_fee + r.completed_revenue - r.fixed_salary - r.overtime_pay)) < 1e-3 for r in may)
    again = jobs.branch_month_close(spark, base, MAY, [r.id for r in central_staff_ids(src).collect()], root=root).collect()
    assert sorted(again) == sorted(may)
    folder, = os.listdir(f"{root}/month_close")
    stored = MonthlyTable(spark, f"{root}/month_close/{folder}", CLOSED, "month").read().collect()
    assert len(stored) == len(may) + len(june)
