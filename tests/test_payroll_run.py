"""Pay slips with back pay, the revenue forecast and the history by staff id.

All names, ids and amounts of the payroll are made up for the test.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.params import Period
from tallyspark.plans.forecast import revenue_forecast_branch
from tallyspark.plans.history import monthly_cost_revenue_history, monthly_cost_revenue_history_by_id
from tallyspark.plans.payroll import Payroll, central_staff_ids
from tallyspark.plans.payroll_run import SLIPS, pay_slips
from tallyspark.sources.months import MonthlyTable
from tallyspark.sources.schemas import ROSTER_CELLS, SCHEMAS
from tallyspark.sources.tables import Sources
from tests.helpers import data_dir

T = dt.datetime
OLD = T(2020, 1, 1)
APRIL, MAY, JUNE = (dt.date(2024, m, 1) for m in (4, 5, 6))


def _checkin(id_, hours, start, known):
    return id_, 1, 10, hours, 0, 1, start, start, 1, None, known


def _pay(code, name, pid, total):
    return "1", code, name, pid, "Fulltime", "B1", "2024-01-01", total, "0", "0", total, 100.0, 200.0, 300.0, 50.0, "", "0", "22"


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("payroll"))
    cells = dict.fromkeys(ROSTER_CELLS, "") | {"t2_ca1": "a", "t6_ca5": "a"}
    rows = {
        "staff": [(1, "An", 1, OLD), (2, "Binh", 1, OLD)],
        "classes": [(10, "A", 1, 2, OLD, None)],
        "pay_records": [_pay("GV1", "An", 1, "2.700.000"), _pay("GV2", "Binh", 2, "1.000.000"), _pay("GV3", "Chi", None, "5.000.000")],
        "rosters": [(1, "An", "Fulltime", "2024-01-01", *[cells[c] for c in ROSTER_CELLS])],
        # Mondays at 06:35 pay 100 an hour, Fridays at 18:10 pay 200.
        "attendance": [
            _checkin(1, 2.0, T(2024, 4, 8, 6, 35), T(2024, 4, 8, 7, 0)),
            _checkin(2, 1.0, T(2024, 4, 15, 6, 35), T(2024, 5, 20)),  # recorded after April was paid
            _checkin(3, 3.0, T(2024, 4, 22, 6, 35), T(2024, 4, 22, 7, 0)), _checkin(3, 1.0, T(2024, 4, 22, 6, 35), T(2024, 5, 10)),
            _checkin(4, 2.0, T(2024, 5, 6, 6, 35), T(2024, 5, 6, 7, 0)),
            _checkin(5, 1.0, T(2024, 5, 13, 6, 35), T(2024, 6, 4)),  # exactly at the cutoff of May: not in time
            # Moved from April to May after April was paid, and sent twice.
            _checkin(6, 1.0, T(2024, 4, 29, 6, 35), T(2024, 4, 29, 7, 0)), *[_checkin(6, 1.0, T(2024, 5, 27, 6, 35), T(2024, 5, 28))] * 2,
            _checkin(7, 1.0, T(2024, 5, 31, 18, 10), T(2024, 6, 3, 23, 59))],
    }
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{base}/{name}.parquet")
    return base


def test_runs_pay_what_is_due_and_no_more(spark, world, root):
    slips = {m: {r.id_gg: r for r in jobs.payroll_run_month(spark, world, m, APRIL, 3, root).collect()} for m in (APRIL, MAY, JUNE)}
    assert {m: (s[1].overtime_pay, s[1].back_pay) for m, s in slips.items()} == {APRIL: (600.0, 0.0), MAY: (500.0, -200.0), JUNE: (0.0, 100.0)}
    assert all(set(s) == {1, 2} for s in slips.values())
    assert tuple(slips[MAY][1]) == (1, "An", "Fulltime", 2.7e6, 500.0, -200.0, 2700300.0)
    assert tuple(slips[MAY][2])[3:] == (1e6, 0.0, 0.0, 1e6)

    jobs.payroll_run_month(spark, world, MAY, MAY, 3, root)  # a second run of May, without back pay for April
    folder, = os.listdir(f"{root}/payroll_runs")
    stored = MonthlyTable(spark, f"{root}/payroll_runs/{folder}/slips", SLIPS, "month").read().where("id_gg = 1")
    assert {r.month: r.back_pay for r in stored.collect()} == {APRIL: 0.0, MAY: 0.0, JUNE: 100.0}
    schema = Payroll(Sources(spark, world), Period(MAY, MAY)).pay_typed.withColumn("month", F.lit(MAY)).schema
    unknown = MonthlyTable(spark, f"{root}/payroll_runs/{folder}/quarantine", schema, "month").read().collect()
    assert sorted((r.month, r.ho_va_ten) for r in unknown) == [(m, "Chi") for m in (APRIL, MAY, JUNE)]
    with pytest.raises(ValueError):
        jobs.payroll_run_month(spark, world, APRIL, MAY, 0, root)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_back_pay_is_the_difference_of_whole_months(spark, size):
    src = Sources(spark, data_dir(size))
    months = [Period.month(2024, m, whole_days=True) for m in (2, 3, 4)]

    def due(period, known):
        pay = Payroll(src.with_rows("attendance", F.col("updated_at") < F.lit(known).cast("timestamp_ntz")), period).overtime_pay_person()
        return {r.id_gg: r.overtime_pay for r in pay.collect()}

    then, now = dt.date(2024, 5, 3), dt.date(2024, 6, 3)
    paid, owed = ([due(p, known) for p in months] for known in (then, now))
    this = due(Period.month(2024, 5, whole_days=True), now)
    slips = pay_slips(src, MAY, dt.date(2024, 2, 1), 2).collect()
    for r in slips:
        assert abs(r.back_pay - sum(b.get(r.id_gg, 0) - a.get(r.id_gg, 0) for a, b in zip(paid, owed))) < 1e-3
        assert abs(r.overtime_pay - this.get(r.id_gg, 0)) < 1e-3
    assert len({r.id_gg for r in slips}) == len(slips) and any(r.back_pay for r in slips)


def test_forecast_beats_the_mean_of_the_year_before(spark):
    src = Sources(spark, data_dir("sf0.1"))
    rows = [r for r in revenue_forecast_branch(src).collect() if r.actual is not None]
    actual = {(r.lop_cn, r.month): r.revenue for r in src.lessons.join(src.classes, "lop_id").where("lop_cn IS NOT NULL").groupBy(
        "lop_cn", F.to_date(F.date_trunc("month", "date_created")).alias("month")).agg(F.sum("price").alias("revenue")).collect()}
    big = {b for b, _ in actual if sum(v for (c, _), v in actual.items() if c == b) > 1e10}

    def year_before(branch, month):
        months = [dt.date(month.year - (month.month <= i), (month.month - i - 1) % 12 + 1, 1) for i in range(1, 13)]
        return sum(actual.get((branch, m), 0) for m in months) / 12

    error = sum(abs(r.forecast - r.actual) for r in rows if r.lop_cn in big)
    plain = sum(abs(year_before(r.lop_cn, r.month) - r.actual) for r in rows if r.lop_cn in big)
    assert big and error < 0.9 * plain


def test_forecast_ignores_what_arrives_later(spark):
    src = Sources(spark, data_dir("sf0.01"))
    month = dt.date(2024, 3, 1)
    early = src.raw("lesson_details").where(F.col("updated_at") < F.lit(month).cast("timestamp_ntz"))
    forecasts = [{r.lop_cn: round(r.forecast, 3) for r in revenue_forecast_branch(s).where(F.col("month") == F.lit(month)).collect()}
                 for s in (src, src.with_table("lesson_details", early))]
    assert forecasts[0] == forecasts[1] and forecasts[0]
    assert revenue_forecast_branch(src.with_table("lesson_details", early.limit(0))).isEmpty()


def test_history_by_id_follows_its_list(spark, root):
    base, span = data_dir("sf0.01"), Period(APRIL, dt.date(2024, 5, 31))
    src = Sources(spark, base)
    central = [r.id for r in src.staff.orderBy("id").limit(3).collect()]
    for ids in (None, central):
        got = monthly_cost_revenue_history_by_id(spark, base, root, ids, span)
        payroll = Payroll(src, Period.month(2024, 5))
        split = payroll.salary_allocation_by_id(central_staff_ids(src) if ids is None else ids)
        salary = {r.lop_cn: r.s for r in split.groupBy("lop_cn").agg(F.sum("allocated").alias("s")).collect()}
        rows = {r.lop_cn: r for r in got.where("month = '2024-05-01'").collect()}
        assert rows and all(abs(r.fixed_salary - salary[b]) < 0.01 for b, r in rows.items())
        parts = (payroll.overtime_pay_branch(), jobs.revenue_branch(spark, base, Period.month(2024, 5)))
        assert set(rows) == set(salary).intersection(*[{r.lop_cn for r in p.collect()} for p in parts])
    by_name = {(r.month, r.lop_cn): (r.overtime_pay, r.revenue) for r in monthly_cost_revenue_history(spark, base, root, span=span).collect()}
    assert all(by_name.get((r.month, r.lop_cn), (r.overtime_pay, r.revenue)) == (r.overtime_pay, r.revenue) for r in got.collect())
