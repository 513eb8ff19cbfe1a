"""The period dashboard: every result of a period and branch, written together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.params import Period
from tallyspark.plans import ratios, revenue
from tallyspark.plans.lesson_days import summed
from tallyspark.plans.payroll import Payroll, central_staff_names
from tallyspark.sources.store import VersionedFolder, source_key, write_tables
from tallyspark.sources.tables import Sources


def run_dashboard(spark: SparkSession, base_dir: str, period: Period, branch: int, root: str,
                  exclude_names=None, shared_names=None) -> DataFrame:
    """Compute and write the dashboard of (period, branch); return the branch ratios.

    Lessons are summed by class, teacher and day and check-ins matched to pay
    once, and these small frames are checkpointed and shared by all results.
    Results are committed together as a new version of the folder named by
    start, end and branch, so a rerun replaces what readers see, and a stopped
    run leaves the previous results in place.
    """
    src = Sources(spark, base_dir)
    src = src.with_lesson_days(summed(src.during("lesson_details", period)).checkpoint())
    exclude = central_staff_names(src) if exclude_names is None else exclude_names
    shared = central_staff_names(src) if shared_names is None else shared_names
    payroll = Payroll(src, period).pin()
    results = {
        "cost_revenue_ratio_branch": ratios.cost_revenue_ratio_branch(payroll, exclude, shared),
        "revenue_summary": revenue.revenue_summary(src, period),
        "revenue_monthly": revenue.revenue_monthly(src, branch),
        "revenue_daily": revenue.revenue_daily(src, period, branch),
        "cost_revenue_ratio_person": ratios.cost_revenue_ratio_person(payroll, branch, exclude, shared),
        "overtime_share_person": ratios.overtime_share_person(payroll, branch),
    }
    name = f"start={period.start.isoformat()}_end={period.end.isoformat()}_branch={branch}"
    version = write_tables(spark, VersionedFolder(spark, f"{root}/dashboard/{source_key(base_dir)}/{name}"), results)
    flagship = results["cost_revenue_ratio_branch"]
    return spark.read.schema(flagship.schema).parquet(f"{version.path}/cost_revenue_ratio_branch")
