"""One entry point per report: ``name(spark, base_dir, **parameters) -> DataFrame``.

``base_dir`` is the folder holding the landed exports (one Parquet file or
folder per table, named after the table).  Parameters default to a one-month
period, branch 1, and central staff taken from the staff table (staff without
a home branch).  Every function returns a lazy DataFrame, except where the
report's job is to write tables (loads, history, dashboard): those write first
and return the written result read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.params import DEFAULT_BRANCH, DEFAULT_LAG_DAYS, DEFAULT_PERIOD, Period
from tallyspark.plans import audits, cohorts, forecast, ratios, restatements, revenue, teaching
from tallyspark.plans.payroll import Payroll, central_staff_ids, central_staff_names
from tallyspark.sources.tables import Sources


def _names(src: Sources, names):
    return central_staff_names(src) if names is None else names


def _payroll(spark, base_dir, period, deduplicated=False) -> Payroll:
    return Payroll(Sources(spark, base_dir, deduplicated), period)


# ---------------------------------------------------------------- revenue

def revenue_branch(spark: SparkSession, base_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Attended-lesson revenue of the period per class branch (end day counted at midnight)."""
    return revenue.revenue_branch(Sources(spark, base_dir), period)


def revenue_branch_whole_days(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Attended-lesson revenue per branch with the end day counted in full."""
    return revenue.revenue_branch(Sources(spark, base_dir), period, whole_days=True)


def revenue_person(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Attended-lesson revenue of the period per teacher known to the staff table."""
    return revenue.revenue_person(Sources(spark, base_dir), period)


def revenue_person_branch(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Attended-lesson revenue of the period per teacher and class branch."""
    return revenue.revenue_person_branch(Sources(spark, base_dir), period)


def revenue_daily(spark, base_dir, period: Period = DEFAULT_PERIOD, branch: int = DEFAULT_BRANCH) -> DataFrame:
    """Revenue of one branch per lesson day."""
    return revenue.revenue_daily(Sources(spark, base_dir), period, branch)


def revenue_daily_by_branch(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue per lesson day with one column per known branch."""
    return revenue.revenue_daily_by_branch(Sources(spark, base_dir), period)


def revenue_monthly(spark, base_dir, branch: int = DEFAULT_BRANCH) -> DataFrame:
    """Revenue of one branch per month name since 2023, twelve rows, years merged."""
    return revenue.revenue_monthly(Sources(spark, base_dir), branch)


def revenue_monthly_by_year(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue per branch and calendar month of the period, dense, end day in full."""
    return revenue.revenue_monthly_by_year(Sources(spark, base_dir), period)


def class_revenue_period(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue and lesson volume per class of the period, unknown classes included."""
    return revenue.class_revenue_period(Sources(spark, base_dir), period)


def teacher_revenue_monthly(spark, base_dir) -> DataFrame:
    """Revenue, hours and contracts per teacher and month over all history."""
    return revenue.teacher_revenue_monthly(Sources(spark, base_dir))


def approx_students_taught_month(spark, base_dir) -> DataFrame:
    """Estimated distinct students taught per branch and month."""
    return revenue.approx_students_taught_month(Sources(spark, base_dir))


def active_orders_branch(spark, base_dir) -> DataFrame:
    """Active contracts of real, undeleted students per branch."""
    return revenue.active_orders_branch(Sources(spark, base_dir))


def active_students_distinct_branch(spark, base_dir) -> DataFrame:
    """Distinct students holding an active contract per branch."""
    return revenue.active_students_distinct_branch(Sources(spark, base_dir))


def approx_active_students_branch(spark, base_dir) -> DataFrame:
    """Estimated distinct students with an active contract per branch."""
    return revenue.approx_active_students_branch(Sources(spark, base_dir))


def active_classes_branch(spark, base_dir) -> DataFrame:
    """Running, undeleted classes per branch."""
    return revenue.active_classes_branch(Sources(spark, base_dir))


def revenue_per_unit(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Revenue per active student and per running class, per branch."""
    return revenue.revenue_per_unit(Sources(spark, base_dir), period)


def transfer_fee_branch(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Ten-percent fee on tuition transferred in the period, per branch."""
    return revenue.transfer_fee_branch(Sources(spark, base_dir), period)


def transfer_fee_detail(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every tuition transfer of the period with its fee and the amount left."""
    return revenue.transfer_fee_detail(Sources(spark, base_dir), period)


def student_transfer_monthly(spark, base_dir) -> DataFrame:
    """Transfers, amount and fee per branch and month over all history."""
    return revenue.student_transfer_monthly(Sources(spark, base_dir))


def completed_revenue_branch(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Value of unused hours of contracts finished in the period, per branch."""
    return revenue.completed_revenue_branch(Sources(spark, base_dir), period)


def completed_revenue_contract(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Every contract finished in the period with unused hours and their value."""
    return revenue.completed_revenue_contract(Sources(spark, base_dir), period)


def contract_hours_balance(spark, base_dir, as_of: dt.date = DEFAULT_PERIOD.end) -> DataFrame:
    """Hours bought, used and left per current contract as of a date."""
    return revenue.contract_hours_balance(Sources(spark, base_dir), as_of)


def deferred_revenue_branch(spark, base_dir, as_of: dt.date = DEFAULT_PERIOD.end) -> DataFrame:
    """Unearned tuition of active contracts per branch as of a date."""
    return revenue.deferred_revenue_branch(Sources(spark, base_dir), as_of)


def deferred_revenue_rollforward(spark, base_dir) -> DataFrame:
    """Tuition paid in advance per branch and month: opening, sold, earned, released, closing."""
    return restatements.deferred_revenue_rollforward(Sources(spark, base_dir))


def revenue_restatement_month(spark, base_dir, known_on: dt.date = DEFAULT_PERIOD.end + dt.timedelta(days=1)) -> DataFrame:
    """Revenue per branch and month as known before a date against today's."""
    return restatements.revenue_restatement_month(Sources(spark, base_dir), known_on)


def revenue_forecast_branch(spark, base_dir) -> DataFrame:
    """Each month's revenue per branch as forecast when the month began, beside the actual revenue."""
    return forecast.revenue_forecast_branch(Sources(spark, base_dir))


def revenue_summary(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """All revenue kinds per branch with a total and a grand-total row."""
    return revenue.revenue_summary(Sources(spark, base_dir), period)


def revenue_summary_display(spark, base_dir, period: Period = DEFAULT_PERIOD,
                            branch: int = DEFAULT_BRANCH) -> DataFrame:
    """One branch's revenue summary as whole-unit text with thousands separators."""
    return revenue.revenue_summary_display(Sources(spark, base_dir), period, branch)


# ---------------------------------------------------------------- payroll

def prorated_fixed_salary(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Pay row in force at the period end, salary prorated to working days."""
    return _payroll(spark, base_dir, period).prorated


def prorated_fixed_salary_by_month(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Fixed salary prorated month by month over the period."""
    from tallyspark.plans.payroll import prorated_fixed_salary_by_month as by_month
    payroll = _payroll(spark, base_dir, period)
    return by_month(payroll.pay_typed, period)


def overtime_grid(spark, base_dir, end: dt.date = DEFAULT_PERIOD.end) -> DataFrame:
    """Roster slots (in / out) in force at a date, per teacher name."""
    return _payroll(spark, base_dir, Period(end, end)).grid


def attendance_hours(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Teaching hours of the period by teacher, class, shift, weekday and day part."""
    return _payroll(spark, base_dir, period).hours


def overtime_detail(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Paid out-of-hours rows of the period with the rate applied."""
    return _payroll(spark, base_dir, period).detail


def overtime_pay_person(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Out-of-hours pay of the period per teacher."""
    return _payroll(spark, base_dir, period).overtime_pay_person()


def overtime_pay_branch(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Out-of-hours pay of the period per class branch."""
    return _payroll(spark, base_dir, period).overtime_pay_branch()


def salary_allocation(spark, base_dir, period: Period = DEFAULT_PERIOD, exclude_names=None,
                      shared_names=None) -> DataFrame:
    """Fixed salary split over branches by in-hours, plus central staff by fixed shares."""
    payroll = _payroll(spark, base_dir, period)
    return payroll.salary_allocation(_names(payroll.src, exclude_names), _names(payroll.src, shared_names))


def salary_allocation_by_id(spark, base_dir, period: Period = DEFAULT_PERIOD, central_ids=None) -> DataFrame:
    """Fixed salary split with in-hours pooled per staff id."""
    payroll = _payroll(spark, base_dir, period)
    ids = central_staff_ids(payroll.src) if central_ids is None else central_ids
    return payroll.salary_allocation_by_id(ids)


def assistant_pay_person(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Assistant-hour pay of the period per teacher."""
    return _payroll(spark, base_dir, period).assistant_pay_person()


def roster_vs_actual_out_hours(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Roster slots against out-of-hours and in-hours actually taught."""
    return _payroll(spark, base_dir, period).roster_vs_actual_out_hours()


def unpaid_attendance_hours(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Attendance hours the payroll never reaches, by first reason."""
    return _payroll(spark, base_dir, period).unpaid_attendance_hours()


def overtime_back_pay(spark, base_dir, period: Period = DEFAULT_PERIOD,
                      paid_on: dt.date = DEFAULT_PERIOD.end + dt.timedelta(days=1)) -> DataFrame:
    """What late and corrected check-ins change in each teacher's out-of-hours pay after it was paid."""
    return restatements.overtime_back_pay(Sources(spark, base_dir), period, paid_on)


# ---------------------------------------------------------------- ratios

def cost_revenue_ratio_branch(spark, base_dir, period: Period = DEFAULT_PERIOD, exclude_names=None,
                              shared_names=None) -> DataFrame:
    """Teacher payroll cost against attendance revenue per branch (flagship)."""
    payroll = _payroll(spark, base_dir, period)
    return ratios.cost_revenue_ratio_branch(payroll, _names(payroll.src, exclude_names),
                                            _names(payroll.src, shared_names))


def branch_ratio_chart_series(spark, base_dir, period: Period = DEFAULT_PERIOD, exclude_names=None,
                              shared_names=None) -> DataFrame:
    """The flagship ratio as category, value and percent label."""
    return ratios.branch_ratio_chart_series(
        cost_revenue_ratio_branch(spark, base_dir, period, exclude_names, shared_names))


def ratio_chart_series(spark, base_dir, period: Period = DEFAULT_PERIOD, branch: int = DEFAULT_BRANCH,
                       exclude_names=None, shared_names=None, branch_names=None) -> DataFrame:
    """Points of all ratio charts with names, label text and position."""
    payroll = _payroll(spark, base_dir, period)
    return ratios.ratio_chart_series(payroll, branch, _names(payroll.src, exclude_names),
                                     _names(payroll.src, shared_names), branch_names)


def cost_revenue_person_branch(spark, base_dir, period: Period = DEFAULT_PERIOD, exclude_names=None,
                               shared_names=None) -> DataFrame:
    """Payroll cost against branch revenue per teacher and branch."""
    payroll = _payroll(spark, base_dir, period)
    return ratios.cost_revenue_person_branch(payroll, _names(payroll.src, exclude_names),
                                             _names(payroll.src, shared_names))


def cost_revenue_ratio_person(spark, base_dir, period: Period = DEFAULT_PERIOD,
                              branch: int = DEFAULT_BRANCH, exclude_names=None,
                              shared_names=None) -> DataFrame:
    """Payroll cost against own revenue per teacher of a branch, by work mode."""
    payroll = _payroll(spark, base_dir, period)
    return ratios.cost_revenue_ratio_person(payroll, branch, _names(payroll.src, exclude_names),
                                            _names(payroll.src, shared_names))


def overtime_share_person(spark, base_dir, period: Period = DEFAULT_PERIOD,
                          branch: int = DEFAULT_BRANCH) -> DataFrame:
    """Share of out-of-hours pay in total pay for salaried teachers of a branch."""
    return ratios.overtime_share_person(_payroll(spark, base_dir, period), branch)


def teacher_cost_revenue_all(spark, base_dir, period: Period = DEFAULT_PERIOD, exclude_names=None,
                             shared_names=None) -> DataFrame:
    """Payroll cost against own revenue per teacher across all branches."""
    payroll = _payroll(spark, base_dir, period)
    return ratios.teacher_cost_revenue_all(payroll, _names(payroll.src, exclude_names),
                                           _names(payroll.src, shared_names))


def empty_period_flags(spark, base_dir, period: Period = DEFAULT_PERIOD, exclude_names=None,
                       shared_names=None) -> DataFrame:
    """Which revenue and payroll parts of the period have any rows."""
    payroll = _payroll(spark, base_dir, period)
    return ratios.empty_period_flags(payroll, _names(payroll.src, exclude_names),
                                     _names(payroll.src, shared_names))


# ---------------------------------------------------------------- audits

def checkin_lesson_reconciliation(spark, base_dir) -> DataFrame:
    """Teacher check-ins against student lessons per class and day."""
    return restatements.checkin_lesson_reconciliation(Sources(spark, base_dir))


def late_entries_report(spark, base_dir, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Rows recorded more than lag_days after their session, per source and month."""
    return audits.late_entries_report(Sources(spark, base_dir), lag_days)


def orphan_reference_report(spark, base_dir) -> DataFrame:
    """References to persons, classes, students or contracts that match nothing."""
    return audits.orphan_reference_report(Sources(spark, base_dir))


def pay_sheet_consistency(spark, base_dir) -> DataFrame:
    """Pay rows whose total differs from the sum of its parts."""
    return audits.pay_sheet_consistency(Sources(spark, base_dir))


def source_duplicates_report(spark, base_dir) -> DataFrame:
    """Repeated sends and multi-version ids per fact export."""
    return audits.source_duplicates_report(Sources(spark, base_dir))


def double_claimed_hours(spark, base_dir) -> DataFrame:
    """Teaching hours claimed twice because a teacher's check-ins of a day overlap."""
    return teaching.double_claimed_hours(Sources(spark, base_dir))


def schedule_fulfilment_month(spark, base_dir, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Scheduled days of running classes against days taught, per month."""
    return teaching.schedule_fulfilment_month(Sources(spark, base_dir), period)


def class_margin(spark, base_dir, period: Period = DEFAULT_PERIOD, central_ids=None) -> DataFrame:
    """Revenue of each class less the teacher pay spent on it."""
    src = Sources(spark, base_dir)
    return teaching.class_margin(src, period, central_staff_ids(src) if central_ids is None else central_ids)


def student_cohort_revenue(spark, base_dir) -> DataFrame:
    """Students still taught and revenue by starting month and months since, per branch."""
    return cohorts.student_cohort_revenue(Sources(spark, base_dir))


def name_mismatch_report(spark, base_dir) -> DataFrame:
    """Staff whose name differs between staff table, pay sheet and roster."""
    return audits.name_mismatch_report(Sources(spark, base_dir))


def attendance_shift_profile(spark, base_dir) -> DataFrame:
    """Sessions, hours and late entries per branch, weekday and shift."""
    return audits.attendance_shift_profile(Sources(spark, base_dir))


def teacher_monthly_hours(spark, base_dir) -> DataFrame:
    """Sessions and hours per teacher and month by day part and weekend."""
    return audits.teacher_monthly_hours(Sources(spark, base_dir))


# ---------------------------------------------------------------- jobs that write
# ``root`` is the shared folder for written tables and job progress; by default
# the cluster's checkpoint folder (see tallyspark.session.work_root).

def _root(spark, root):
    from tallyspark.session import ensure_checkpoint_dir, work_root
    folder = work_root(spark, root)
    ensure_checkpoint_dir(spark, folder)
    return folder


def source_snapshot_refresh(spark, base_dir, root: str | None = None) -> DataFrame:
    """Write the current table of each export; quarantine rows without an id."""
    from tallyspark.plans.loads import refresh_snapshots
    return refresh_snapshots(spark, base_dir, _root(spark, root))


def revenue_branch_current_snapshot(spark, base_dir, period: Period = DEFAULT_PERIOD,
                                    root: str | None = None) -> DataFrame:
    """Revenue per branch read from the refreshed current tables, which are written first if missing."""
    from tallyspark.plans.loads import has_snapshots, refresh_snapshots
    folder = _root(spark, root)
    if not has_snapshots(spark, base_dir, folder):
        refresh_snapshots(spark, base_dir, folder)
    return revenue.revenue_branch(Sources.from_snapshots(spark, base_dir, folder), period)


def lesson_month_refresh(spark, base_dir, loaded_until: dt.date = DEFAULT_PERIOD.end + dt.timedelta(days=1),
                         root: str | None = None) -> DataFrame:
    """Months of stored lessons that the lessons landed since a date change, and how."""
    from tallyspark.plans.loads import refresh_lesson_months
    return refresh_lesson_months(spark, base_dir, loaded_until, _root(spark, root))


def lesson_day_summary(spark, base_dir, root: str | None = None) -> DataFrame:
    """Stored sums of lessons per class, teacher and day, brought up to date."""
    from tallyspark.plans.lesson_days import update_lesson_days
    return update_lesson_days(spark, base_dir, _root(spark, root))


def approx_students_rolling(spark, base_dir, n: int = 3, root: str | None = None) -> DataFrame:
    """Estimated distinct students per branch in the n months up to each month, from stored sketches."""
    from tallyspark.plans.student_sketches import stored_sketches, students_over_months
    return students_over_months(stored_sketches(spark, base_dir, _root(spark, root)), n)


def branch_month_close(spark, base_dir, month: dt.date = DEFAULT_PERIOD.start, central_ids=None,
                       root: str | None = None) -> DataFrame:
    """Store and return all revenue, all teacher pay and the result of every branch for a month."""
    from tallyspark.plans.month_close import close_month
    from tallyspark.sources.store import source_key
    src = Sources(spark, base_dir)
    ids = central_staff_ids(src) if central_ids is None else central_ids
    return close_month(src, month, ids, f"{_root(spark, root)}/month_close/{source_key(base_dir)}")


def payroll_run_month(spark, base_dir, month: dt.date = DEFAULT_PERIOD.start, first_month: dt.date | None = None, lag: int = 0,
                      root: str | None = None) -> DataFrame:
    """Store and return a month's pay slips, with back pay for the months since ``first_month`` (by default January)."""
    from tallyspark.plans.payroll_run import run_payroll
    from tallyspark.sources.store import source_key
    return run_payroll(Sources(spark, base_dir), month, first_month or month.replace(month=1), lag,
                       f"{_root(spark, root)}/payroll_runs/{source_key(base_dir)}")


def staff_id_repair(spark, base_dir, root: str | None = None) -> DataFrame:
    """Write the pay sheet and roster with missing staff ids filled in by name; return the names concerned."""
    from tallyspark.plans.id_repair import repair_staff_ids
    from tallyspark.sources.store import source_key
    return repair_staff_ids(Sources(spark, base_dir), f"{_root(spark, root)}/staff_id_repair/{source_key(base_dir)}")


def attendance_period_load(spark, base_dir, period: Period = DEFAULT_PERIOD,
                           root: str | None = None) -> DataFrame:
    """Upsert the period's check-ins into the attendance store; return its rows."""
    from tallyspark.plans.loads import load_attendance_period
    return load_attendance_period(spark, base_dir, period, _root(spark, root))


def pay_sheet_load(spark, base_dir, root: str | None = None) -> DataFrame:
    """Write the typed pay table (dots removed from all text) and its quarantine."""
    from tallyspark.plans.loads import load_pay_sheet
    return load_pay_sheet(spark, base_dir, _root(spark, root), strip_dots_everywhere=True)


def pay_sheet_load_numeric_only(spark, base_dir, root: str | None = None) -> DataFrame:
    """Write the typed pay table with dots removed from money cells only."""
    from tallyspark.plans.loads import load_pay_sheet
    return load_pay_sheet(spark, base_dir, _root(spark, root), strip_dots_everywhere=False)


def roster_grid_load(spark, base_dir, root: str | None = None) -> DataFrame:
    """Write every roster row as 42 long grid rows."""
    from tallyspark.plans.loads import load_roster_grid
    return load_roster_grid(spark, base_dir, _root(spark, root))


def contract_status_history(spark, base_dir, root: str | None = None) -> DataFrame:
    """Write contract versions as validity intervals."""
    from tallyspark.plans.history import write_contract_history
    return write_contract_history(spark, base_dir, _root(spark, root))


def monthly_cost_revenue_history(spark, base_dir, root: str | None = None, exclude_names=None,
                                 shared_names=None) -> DataFrame:
    """Write the branch ratios of every month, resumable after a stop."""
    from tallyspark.plans.history import monthly_cost_revenue_history as history
    return history(spark, base_dir, _root(spark, root), exclude_names, shared_names)


def monthly_cost_revenue_history_by_id(spark, base_dir, root: str | None = None, central_ids=None) -> DataFrame:
    """Write the branch ratios of every month with salaries split by staff id, resumable after a stop."""
    from tallyspark.plans.history import monthly_cost_revenue_history_by_id as history
    return history(spark, base_dir, _root(spark, root), central_ids)


def period_dashboard(spark, base_dir, period: Period = DEFAULT_PERIOD, branch: int = DEFAULT_BRANCH,
                     root: str | None = None, exclude_names=None, shared_names=None) -> DataFrame:
    """Write every dashboard result of a period and branch; return the branch ratios."""
    from tallyspark.plans.dashboard import run_dashboard
    return run_dashboard(spark, base_dir, period, branch, _root(spark, root), exclude_names, shared_names)


# ---------------------------------------------------------------- streams

def lesson_details_merge(spark, base_dir, root: str | None = None) -> DataFrame:
    """Keep the current lesson table from the lesson stream."""
    from tallyspark.streaming import jobs as streams
    return streams.lesson_details_merge(spark, base_dir, _root(spark, root))


def stream_revenue_branch_day(spark, base_dir, root: str | None = None) -> DataFrame:
    """Keep revenue per branch and lesson day from the lesson stream."""
    from tallyspark.streaming import jobs as streams
    return streams.stream_revenue_branch_day(spark, base_dir, _root(spark, root))


def stream_attendance_hours_day(spark, base_dir, root: str | None = None) -> DataFrame:
    """Keep sessions and hours per teacher and day from the check-in stream."""
    from tallyspark.streaming import jobs as streams
    return streams.stream_attendance_hours_day(spark, base_dir, _root(spark, root))


def stream_transfer_fee_branch_month(spark, base_dir, root: str | None = None) -> DataFrame:
    """Keep transfer fees per branch and month from the status stream."""
    from tallyspark.streaming import jobs as streams
    return streams.stream_transfer_fee_branch_month(spark, base_dir, _root(spark, root))


def stream_late_lesson_monitor(spark, base_dir, root: str | None = None) -> DataFrame:
    """Keep versions received, late and corrections per arrival day."""
    from tallyspark.streaming import jobs as streams
    return streams.stream_late_lesson_monitor(spark, base_dir, _root(spark, root))
