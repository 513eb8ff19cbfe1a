"""Loads, histories and streams: compared with brute-force DuckDB results, rerun for idempotence."""

import datetime as dt
import glob
import os
import re

import pytest

from tallyspark import jobs
from tallyspark.params import Period
from tallyspark.plans import history
from tallyspark.plans.history import monthly_cost_revenue_history
from tallyspark.plans.lesson_days import summed
from tallyspark.plans.ratios import cost_revenue_ratio_branch
from tallyspark.plans.payroll import Payroll, central_staff_names
from tallyspark.sources import store
from tallyspark.sources.store import write_tables
from tallyspark.sources.tables import Sources
from tests.helpers import data_dir, duck, plan_text, same_rows

SMALL = "sf0.001"

CURRENT_LESSONS = """
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) rn
                              FROM lesson_details) WHERE rn = 1"""


def _check(got, sql, base):
    ok, msg = same_rows(got.collect(), duck(base).execute(sql).fetchall())
    assert ok, msg


def test_snapshot_refresh_counts_and_rerun(spark, root):
    base = data_dir(SMALL)
    first = jobs.source_snapshot_refresh(spark, base, root=root).collect()
    second = jobs.source_snapshot_refresh(spark, base, root=root).collect()
    assert sorted(first) == sorted(second)
    counts = {r.source: (r.rows_read, r.rows_current, r.rows_quarantined) for r in first}
    con = duck(base)
    assert counts["lesson_details"] == con.execute(
        "SELECT count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM lesson_details").fetchone()
    assert counts["contracts"][1] == con.execute("SELECT count(DISTINCT ketoan_id) FROM contracts").fetchone()[0]


def test_attendance_period_load_is_idempotent(spark, root):
    base = data_dir(SMALL)
    period = Period(dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    first = jobs.attendance_period_load(spark, base, period, root=root).collect()
    second = jobs.attendance_period_load(spark, base, period, root=root).collect()
    assert sorted(first) == sorted(second)
    _check(spark.createDataFrame(first), f"""
        SELECT * FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) rn FROM attendance
          WHERE date_created >= TIMESTAMP '2024-03-01' AND date_created <= TIMESTAMP '2024-03-31')
          WHERE rn = 1)""", base)


def test_contract_history_intervals(spark, root):
    base = data_dir(SMALL)
    got = jobs.contract_status_history(spark, base, root=root)
    _check(got, """
        SELECT ketoan_id, updated_at, lead(updated_at) OVER w, lead(updated_at) OVER w IS NULL,
               ketoan_active, ketoan_coso, date_end, deleted_at
        FROM (SELECT DISTINCT ON (ketoan_id, updated_at) * FROM contracts)
        WINDOW w AS (PARTITION BY ketoan_id ORDER BY updated_at)""", base)


def test_monthly_history_resumes_and_matches_single_months(spark, root):
    base = data_dir(SMALL)
    span = Period(dt.date(2024, 4, 1), dt.date(2024, 6, 30))
    first = monthly_cost_revenue_history(spark, base, root, span=span).collect()
    again = monthly_cost_revenue_history(spark, base, root, span=span).collect()
    assert sorted(first) == sorted(again)
    src = Sources(spark, base)
    names = central_staff_names(src)
    for month in (4, 5, 6):
        single = cost_revenue_ratio_branch(Payroll(src, Period.month(2024, month)), names, names).collect()
        rows = [r[1:] for r in first if r.month == dt.date(2024, month, 1)]
        ok, msg = same_rows(rows, single)
        assert ok, msg


def test_monthly_history_resumes_with_the_first_month_not_written(spark, root, monkeypatch):
    base, span, written = data_dir(SMALL), Period(dt.date(2024, 4, 1), dt.date(2024, 6, 30)), []

    def stops_after_two(*args):
        if len(written) == 2:
            raise RuntimeError("stopped")
        written.append(write_tables(*args).number)

    monkeypatch.setattr(history, "write_tables", stops_after_two)
    with pytest.raises(RuntimeError):
        monthly_cost_revenue_history(spark, base, root, span=span)
    monkeypatch.setattr(history, "write_tables", lambda *args: written.append(write_tables(*args).number))
    resumed = monthly_cost_revenue_history(spark, base, root, span=span)
    assert written == [1, 2, 3] and {r.month.month for r in resumed.collect()} == {4, 5, 6}


def test_monthly_history_sums_lessons_in_more_tasks_when_their_files_are_larger(spark, root, monkeypatch):
    base, span, plans = data_dir(SMALL), Period(dt.date(2024, 4, 1), dt.date(2024, 4, 30)), []
    usual = monthly_cost_revenue_history(spark, base, f"{root}/usual", span=span).collect()
    size = os.path.getsize(f"{base}/lesson_details.parquet")
    monkeypatch.setattr(store, "PART_BYTES", -(-size // 23))
    monkeypatch.setattr(history, "summed", lambda *args: plans.append(summed(*args)) or plans[-1])
    got = monthly_cost_revenue_history(spark, base, f"{root}/many", span=span).collect()
    assert sorted(got) == sorted(usual)
    shuffles = re.findall(r"hashpartitioning\((\w+)#.*, 23\), REPARTITION_BY_NUM", plan_text(plans[0]))
    assert set(shuffles) == {"id", "lop_id"}


def test_lesson_merge_stream_equals_current_rows(spark, root):
    base = data_dir(SMALL)
    got = jobs.lesson_details_merge(spark, base, root=root)
    _check(got, CURRENT_LESSONS, base)
    rerun = jobs.lesson_details_merge(spark, base, root=root)
    assert rerun.count() == got.count()


def test_revenue_day_stream_equals_batch(spark, root):
    base = data_dir(SMALL)
    got = jobs.stream_revenue_branch_day(spark, base, root=root)
    sql = f"""SELECT c.lop_cn, CAST(l.date_created AS DATE), sum(coalesce(l.price, 0)), count(*)
              FROM ({CURRENT_LESSONS}) l JOIN classes c ON c.lop_id = l.lop_id
              WHERE c.lop_cn IS NOT NULL GROUP BY ALL"""
    _check(got, sql, base)
    _check(jobs.stream_revenue_branch_day(spark, base, root=root), sql, base)


def test_hours_day_stream_equals_batch(spark, root):
    base = data_dir(SMALL)
    _check(jobs.stream_attendance_hours_day(spark, base, root=root), """
        SELECT giaovien, CAST(date_created AS DATE), count(*), coalesce(sum(sogio), 0)
        FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) rn
                                          FROM attendance) WHERE rn = 1)
        GROUP BY ALL""", base)


def test_transfer_stream_equals_batch(spark, root):
    base = data_dir(SMALL)
    _check(jobs.stream_transfer_fee_branch_month(spark, base, root=root), """
        WITH con AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ketoan_id
                     ORDER BY updated_at DESC) rn FROM contracts) WHERE rn = 1),
             st AS (SELECT DISTINCT ON (id) * FROM student_statuses)
        SELECT c.ketoan_coso, CAST(date_trunc('month', s.created_at) AS DATE), count(*),
               sum(0.1 * coalesce(s.is_price, 0))
        FROM st s JOIN con c ON c.ketoan_id = s.ketoan_id
        WHERE s.status = 7 AND c.deleted_at IS NULL AND c.ketoan_active = 5 AND c.ketoan_coso IS NOT NULL
        GROUP BY ALL""", base)


def test_late_lesson_monitor_equals_batch(spark, root):
    base = data_dir(SMALL)
    _check(jobs.stream_late_lesson_monitor(spark, base, root=root), """
        WITH v AS (SELECT DISTINCT ON (id, updated_at) * FROM lesson_details),
             f AS (SELECT id, min(updated_at) AS first FROM v GROUP BY id)
        SELECT CAST(v.created_at AS DATE), count(*),
               count(*) FILTER (WHERE v.created_at > v.date_created + INTERVAL 7 DAY),
               count(*) FILTER (WHERE v.updated_at <> f.first)
        FROM v JOIN f USING (id) GROUP BY ALL""", base)


def test_pay_sheet_loads_write_and_return_typed_rows(spark, root):
    base = data_dir(SMALL)
    assert jobs.pay_sheet_load(spark, base, root=root).count() == \
        jobs.pay_sheet_load_numeric_only(spark, base, root=root).count()
    grid = jobs.roster_grid_load(spark, base, root=root)
    assert grid.count() == 42 * duck(base).execute("SELECT count(*) FROM rosters").fetchone()[0]


def test_dashboard_returns_flagship_and_rerun_is_stable(spark, root):
    base = data_dir(SMALL)
    first = jobs.period_dashboard(spark, base, root=root).collect()
    again = jobs.period_dashboard(spark, base, root=root).collect()
    assert sorted(first) == sorted(again)
    ok, msg = same_rows(first, jobs.cost_revenue_ratio_branch(spark, base).collect())
    assert ok, msg


def test_dashboard_writes_every_result_as_its_own_report_gives_it(spark, root):
    base = data_dir("sf0.01")
    jobs.period_dashboard(spark, base, root=root)
    top = glob.glob(f"{root}/dashboard/*/*/v*")
    assert len(top) == 1
    for name in ("cost_revenue_ratio_branch", "revenue_summary", "revenue_monthly", "revenue_daily", "cost_revenue_ratio_person", "overtime_share_person"):
        ok, msg = same_rows(spark.read.parquet(f"{top[0]}/{name}").collect(), getattr(jobs, name)(spark, base).collect())
        assert ok, (name, msg)
