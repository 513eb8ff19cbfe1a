"""Relations between reports that must hold on any data."""

import datetime as dt
from collections import defaultdict

import pytest

from tallyspark import jobs
from tallyspark.params import DEFAULT_BRANCH, DEFAULT_PERIOD, Period
from tests.helpers import data_dir

SIZES = ["sf0.01", "odd"]


@pytest.mark.parametrize("size", SIZES)
def test_whole_day_revenue_of_two_halves_adds_up(spark, size):
    base = data_dir(size)
    whole = {r.lop_cn: r.revenue for r in jobs.revenue_branch_whole_days(spark, base, DEFAULT_PERIOD).collect()}
    first = Period(DEFAULT_PERIOD.start, dt.date(2024, 5, 15))
    second = Period(dt.date(2024, 5, 16), DEFAULT_PERIOD.end)
    parts = defaultdict(float)
    for p in (first, second):
        for r in jobs.revenue_branch_whole_days(spark, base, p).collect():
            parts[r.lop_cn] += r.revenue
    assert set(parts) == set(whole)
    assert all(abs(parts[k] - whole[k]) < 1e-6 for k in whole)


@pytest.mark.parametrize("size", SIZES)
def test_detail_rows_sum_to_branch_figures(spark, size):
    base = data_dir(size)
    daily = sum(r.revenue for r in jobs.revenue_daily(spark, base).collect())
    branch = {r.lop_cn: r.revenue for r in jobs.revenue_branch(spark, base).collect()}
    assert abs(daily - branch.get(DEFAULT_BRANCH, 0.0)) < 1e-6
    done = defaultdict(float)
    for r in jobs.completed_revenue_contract(spark, base).collect():
        done[r.ketoan_coso] += r.value
    assert {k: round(v, 4) for k, v in done.items()} == \
        {r.ketoan_coso: round(r.completed_revenue, 4) for r in jobs.completed_revenue_branch(spark, base).collect()}
    fees = defaultdict(float)
    for r in jobs.transfer_fee_detail(spark, base).collect():
        if r.ketoan_coso is not None:
            fees[r.ketoan_coso] += r.fee or 0.0
    assert {k: round(v, 4) for k, v in fees.items()} == \
        {r.ketoan_coso: round(r.transfer_fee, 4) for r in jobs.transfer_fee_branch(spark, base).collect()}


@pytest.mark.parametrize("size", SIZES)
def test_teacher_branch_revenue_never_exceeds_teacher_revenue(spark, size):
    base = data_dir(size)
    per_branch = defaultdict(float)
    for r in jobs.revenue_person_branch(spark, base).collect():
        per_branch[r.staff_id] += r.revenue
    person = {r.staff_id: r.revenue for r in jobs.revenue_person(spark, base).collect()}
    assert all(v <= person[k] + 1e-6 for k, v in per_branch.items())


@pytest.mark.parametrize("size", SIZES)
def test_split_by_id_adds_up_to_prorated_salary(spark, size):
    base = data_dir(size)
    salary = {r.id_gg: r.salary_prorated for r in jobs.prorated_fixed_salary(spark, base).collect()}
    parts = defaultdict(list)
    for r in jobs.salary_allocation_by_id(spark, base, central_ids=[]).collect():
        parts[r.id_gg].append(r.allocated)
    assert parts
    for pid, values in parts.items():
        assert abs(sum(values) - salary[pid]) <= 0.01 * len(values) + 1e-6


@pytest.mark.parametrize("size", SIZES)
def test_dense_months_and_single_month_proration(spark, size):
    base = data_dir(size)
    months = jobs.revenue_monthly(spark, base).collect()
    assert len(months) in (0, 12) and sorted(r.month for r in months) == list(range(1, 13))[:len(months)]
    a = {r.id_gg: r.salary_prorated for r in jobs.prorated_fixed_salary(spark, base).collect()}
    b = {r.id_gg: r.salary_prorated for r in jobs.prorated_fixed_salary_by_month(spark, base).collect()}
    assert a == b
