"""Cost-to-revenue ratios per branch and per teacher.

Payroll parts (allocated fixed salary, out-of-hours pay) meet attendance
revenue only after both sides are reduced to one row per branch or per
teacher, so every join here is between small, already aggregated frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numeric import percent, percent_text, round_half_even
from tallyspark.functions.text import labelled
from tallyspark.operators.grouping import group_strict
from tallyspark.operators.latest import latest_per_key
from tallyspark.operators.names import membership
from tallyspark.params import BRANCH_NAMES, MODE_FULLTIME, MODE_HOURLY_ONLY, MODE_PARTTIME
from tallyspark.plans import revenue
from tallyspark.plans.payroll import Payroll
from tallyspark.plans.periods import PK
from tallyspark.sources.tables import Sources


def branch_cost(payroll: Payroll, exclude, shared, person: str = "ho_va_ten") -> DataFrame:
    """Per period key and branch: allocated fixed salary and out-of-hours pay, in one pass.

    Equal to summing salary_allocation and overtime_pay_branch per branch, but
    the matched hours are aggregated once per teacher and branch and both parts
    are read from that single frame.  ``has_salary`` and ``has_overtime`` tell
    whether the branch appears in each part.  ``person`` is the column that
    pools a teacher's hours and that both lists hold: the name, or ``id_gg``
    for the split of salary_allocation_by_id.
    """
    pb = membership(payroll.keyed_person_branch, person, exclude, "_excluded")
    pool = F.sum(F.when(F.col("in_rows") > 0, F.col("in_hours"))).over(Window.partitionBy(PK, person))
    hours_part = F.when((F.col("in_rows") > 0) & ~F.col("_excluded"),
                        round_half_even(F.col("salary_prorated") * F.try_divide(F.col("in_hours"), pool), 2))
    rows = pb.select(PK, "lop_cn", hours_part.alias("allocated"),
                     F.when(F.col("in_rows") > 0, ~F.col("_excluded")).alias("_salary_row"),
                     F.when(F.col("out_rows") > 0, F.col("out_pay")).alias("out_pay"),
                     (F.col("out_rows") > 0).alias("_overtime_row"))
    central = payroll.shared_part(shared, person).select(
        PK, "lop_cn", round_half_even(F.col("allocated"), 2).alias("allocated"), F.lit(True).alias("_salary_row"),
        F.lit(None).cast("double").alias("out_pay"), F.lit(False).alias("_overtime_row"))
    both = rows.unionByName(central).where(F.col("lop_cn").isNotNull())
    return both.groupBy(PK, "lop_cn").agg(
        F.coalesce(F.sum("allocated"), F.lit(0.0)).alias("fixed_salary"),
        F.sum("out_pay").alias("overtime_pay"),
        F.max(F.coalesce(F.col("_salary_row"), F.lit(False))).alias("has_salary"),
        F.max("_overtime_row").alias("has_overtime"))


def cost_revenue_ratio_by_period(payroll: Payroll, exclude, shared, person: str = "ho_va_ten") -> DataFrame:
    """Cost-to-revenue per period key and branch (inner on salary, overtime and revenue)."""
    cost = branch_cost(payroll, exclude, shared, person) \
        .where(F.col("has_salary") & F.col("has_overtime"))
    rev = revenue.revenue_branch_by_period(payroll.src, payroll.periods)
    joined = cost.join(rev, [PK, "lop_cn"])
    total = F.col("fixed_salary") + F.col("overtime_pay")
    return joined.select(PK, "lop_cn", "fixed_salary", "overtime_pay", total.alias("total_cost"),
                         "revenue", percent(total, F.col("revenue")).alias("cost_revenue_pct"))


def cost_revenue_ratio_branch(payroll: Payroll, exclude_names, shared_names) -> DataFrame:
    """Teacher payroll cost against attendance revenue per branch.

    A branch has a row only if it has allocated salary, out-of-hours pay and
    revenue in the period (the parts are joined inner).
    """
    return payroll.out(cost_revenue_ratio_by_period(payroll, exclude_names, shared_names))


def branch_ratio_chart_series(ratios: DataFrame) -> DataFrame:
    """Category, value and percent label per branch, ready for a bar chart."""
    return ratios.select(F.col("lop_cn").cast("string").alias("category"),
                         F.col("cost_revenue_pct").alias("value"),
                         percent_text(F.col("cost_revenue_pct")).alias("label"))


def ratio_chart_series(payroll: Payroll, branch: int, exclude_names, shared_names, branch_names=None) -> DataFrame:
    """Points of all ratio charts: chart, position, category, value, label.

    Branches come by name, highest ratio first; a code without a name stands as
    it is.  Teachers (by work mode, and by share of out-of-hours pay) come
    lowest first.  Equal values share a position; missing values come last.
    """
    names = BRANCH_NAMES if branch_names is None else branch_names
    name = F.col("lop_cn").cast("string")
    for code, text in names.items():
        name = F.when(F.col("lop_cn") == code, text).otherwise(name)
    value = F.col("cost_revenue_pct").alias("value")
    branches = cost_revenue_ratio_branch(payroll, exclude_names, shared_names).select(
        F.lit("branch").alias("chart"), name.alias("category"), value)
    teachers = cost_revenue_ratio_person(payroll, branch, exclude_names, shared_names).select(
        F.when(F.col("working_status") == MODE_FULLTIME, "fulltime").otherwise("parttime").alias("chart"),
        F.col("label").alias("category"), value)
    overtime = overtime_share_person(payroll, branch).select(
        F.lit("overtime").alias("chart"), F.col("ho_va_ten").alias("category"), F.col("out_pct").alias("value"))
    order = F.when(F.col("chart") == "branch", -F.col("value")).otherwise(F.col("value"))
    text = percent_text(F.col("value"))
    return branches.unionByName(teachers).unionByName(overtime).select(
        "chart", F.rank().over(Window.partitionBy("chart").orderBy(order.asc_nulls_last())).alias("position"), "category", "value",
        F.when(F.col("chart") == "overtime", F.rtrim(text, F.lit("%"))).otherwise(text).alias("label"))


def _cost_parts(payroll: Payroll, exclude_names, shared_names) -> DataFrame:
    """Per teacher and branch, in one pass over matched hours: hour-part allocation and overtime.

    One row per person-branch frame row (part 'hours' when it carries an hour
    allocation, else null) plus one row per shared-part allocation; ``ot`` is
    the out-of-hours pay where the row has any.
    """
    pb = membership(payroll.keyed_person_branch, "ho_va_ten", exclude_names, "_excluded")
    pool = F.sum(F.when(F.col("in_rows") > 0, F.col("in_hours"))).over(Window.partitionBy(PK, "ho_va_ten"))
    gets_hours = (F.col("in_rows") > 0) & ~F.col("_excluded")
    rows = pb.select(
        PK, F.when(gets_hours, F.lit("hours")).alias("part"), "id_gg", "ho_va_ten", "lop_cn",
        F.when(gets_hours, round_half_even(F.col("salary_prorated") * F.try_divide(F.col("in_hours"), pool), 2))
        .alias("allocated"),
        F.when(F.col("out_rows") > 0, F.col("out_pay")).alias("ot"))
    shared = payroll.shared_part(shared_names, "ho_va_ten").select(
        PK, "part", "id_gg", "ho_va_ten", "lop_cn", round_half_even(F.col("allocated"), 2).alias("allocated"),
        F.lit(None).cast("double").alias("ot"))
    return rows.unionByName(shared)


def _person_branch_cost(payroll: Payroll, exclude_names, shared_names) -> DataFrame:
    """Per (id_gg, ho_va_ten, lop_cn): out-of-hours pay against each allocation row.

    As a full outer join of out-of-hours pay per teacher and branch with the
    allocation rows: each allocation part repeats the branch's out-of-hours
    pay, and a branch with pay but no allocation keeps one row with part null.
    Computed with one window over the single-pass frame instead of a join of
    two separately computed frames.
    """
    parts = _cost_parts(payroll, exclude_names, shared_names)
    key = Window.partitionBy(PK, "id_gg", "ho_va_ten", "lop_cn")
    marked = parts.select("*", F.max("ot").over(key).alias("_key_ot"), F.count("part").over(key).alias("_n_alloc"))
    kept = marked.where(F.col("part").isNotNull() | (F.col("ot").isNotNull() & (F.col("_n_alloc") == 0)))
    return payroll.out(kept.select(
        PK, "part", "id_gg", "ho_va_ten", "lop_cn",
        F.coalesce(F.col("_key_ot"), F.lit(0.0)).alias("overtime"),
        F.coalesce(F.col("allocated"), F.lit(0.0)).alias("allocated"))
        .withColumn("cost", F.col("overtime") + F.col("allocated")))


def cost_revenue_person_branch(payroll: Payroll, exclude_names, shared_names) -> DataFrame:
    rev = revenue.revenue_branch(payroll.src, payroll.period)
    joined = _person_branch_cost(payroll, exclude_names, shared_names).join(rev, "lop_cn")
    return joined.select("part", "id_gg", "ho_va_ten", "lop_cn", "overtime", "allocated", "cost",
                         "revenue", percent(F.col("cost"), F.col("revenue")).alias("cost_revenue_pct"))


def first_schedule_teachers(src: Sources, branch: int) -> DataFrame:
    """Teachers on the first (lowest id) schedule line of some class of ``branch``."""
    first = latest_per_key(src.schedules, ["lop_id"], [F.col("id").asc()])
    in_branch = first.join(src.classes.where(F.col("lop_cn") == F.lit(branch)).select("lop_id"),
                           "lop_id", "left_semi")
    return in_branch.where(F.col("teacher_id").isNotNull()).select("teacher_id").distinct()


def cost_revenue_ratio_person(payroll: Payroll, branch: int, exclude_names, shared_names) -> DataFrame:
    """Payroll cost against own attendance revenue per teacher of a branch, by work mode."""
    src, period = payroll.src, payroll.period
    branches = revenue.revenue_branch(src, period).select("lop_cn")
    cost = _person_branch_cost(payroll, exclude_names, shared_names).join(branches, "lop_cn", "left_semi")
    per_person = group_strict(cost, ["id_gg", "ho_va_ten"], F.sum("cost").alias("total_cost"))
    own = revenue.revenue_person(src, period).withColumnRenamed("staff_id", "id_gg")
    pay = payroll.prorated.select("id_gg", "working_status", "level")
    teachers = first_schedule_teachers(src, branch).withColumnRenamed("teacher_id", "id_gg")
    joined = per_person.join(own, "id_gg").join(pay, "id_gg").join(teachers, "id_gg", "left_semi")
    return joined.where(F.col("working_status").isin(MODE_FULLTIME, MODE_PARTTIME)).select(
        "id_gg", labelled(F.col("fullname"), F.col("level")).alias("label"), "working_status",
        "total_cost", "revenue", percent(F.col("total_cost"), F.col("revenue")).alias("cost_revenue_pct"))


def overtime_share_person(payroll: Payroll, branch: int) -> DataFrame:
    """Share of out-of-hours pay in total pay for salaried teachers of a branch.

    Pay rows are matched by exact name, so a name shared by several pay rows
    repeats the teacher's row once per pay row.
    """
    src = payroll.src
    person = payroll.overtime_pay_person()
    person = person.where(~F.coalesce(F.col("working_status") == F.lit(MODE_HOURLY_ONLY), F.lit(False)))
    names = payroll.prorated.select("ho_va_ten")
    joined = person.join(names, "ho_va_ten")
    home = src.staff.where(F.col("dept") == F.lit(branch)).select(F.col("id").alias("id_gg"))
    kept = joined.where(F.col("salary_prorated") != 0).join(home, "id_gg", "left_semi")
    return kept.select("id_gg", "ho_va_ten", "salary_prorated", "overtime_pay",
                       percent(F.col("overtime_pay"), F.col("salary_prorated") + F.col("overtime_pay"))
                       .alias("out_pct"))


def teacher_cost_revenue_all(payroll: Payroll, exclude_names, shared_names) -> DataFrame:
    """Payroll cost against own revenue for every teacher, all branches together."""
    src, period = payroll.src, payroll.period
    parts = _cost_parts(payroll, exclude_names, shared_names) \
        .where(F.col("part").isNotNull() | F.col("ot").isNotNull())
    cost = payroll.out(parts.groupBy(PK, "id_gg").agg(
        (F.coalesce(F.sum("ot"), F.lit(0.0)) + F.coalesce(F.sum("allocated"), F.lit(0.0))).alias("cost")))
    own = revenue.revenue_person(src, period).select(F.col("staff_id").alias("id_gg"), "revenue")
    both = cost.join(own, "id_gg", "full").select(
        "id_gg", F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    staff = src.staff.select(F.col("id").alias("id_gg"), "fullname")
    return both.join(staff, "id_gg", "left").select(
        "id_gg", "fullname", "cost", "revenue",
        percent(F.col("cost"), F.col("revenue")).alias("cost_revenue_pct"))


def empty_period_flags(payroll: Payroll, exclude_names, shared_names) -> DataFrame:
    """Which parts of the period's report have rows: one row per part, with its row count."""
    src, period = payroll.src, payroll.period
    parts = [
        ("attendance_revenue", revenue.revenue_branch(src, period)),
        ("transfer_fee", revenue.transfer_fee_branch(src, period)),
        ("completed_revenue", revenue.completed_revenue_branch(src, period)),
        ("overtime_pay", payroll.overtime_pay_branch()),
        ("fixed_salary", payroll.salary_allocation(exclude_names, shared_names)),
    ]
    counted = None
    for name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("component"), "rows")
        counted = one if counted is None else counted.unionByName(one)
    return counted.select("component", (F.col("rows") > 0).alias("has_data"), "rows")
