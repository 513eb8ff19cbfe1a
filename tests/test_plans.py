"""Physical plans: no Python in the hot path, pruned scans, pushed filters on current tables."""

import re

from tallyspark import jobs
from tallyspark.params import DEFAULT_PERIOD, Period
from tallyspark.plans import ratios, revenue
from tallyspark.plans.payroll import Payroll, central_staff_names
from tallyspark.plans.periods import Periods
from tallyspark.sources.tables import Sources
from tests.helpers import data_dir, plan_text as _plan, same_rows


def test_flagship_plan_has_no_python_and_no_cartesian_product(spark):
    plan = _plan(jobs.cost_revenue_ratio_branch(spark, data_dir()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_revenue_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.revenue_branch(spark, data_dir()))
    lesson_schemas = [line for line in plan.splitlines()
                      if line.startswith("ReadSchema") and "giohoc" not in line and "price" in line]
    assert lesson_schemas, plan
    assert "ketoan_id" not in lesson_schemas[0] and "created_at" not in lesson_schemas[0].replace("date_created", "")


def test_snapshot_sources_push_period_filter_and_agree(spark, root):
    base = data_dir()
    jobs.source_snapshot_refresh(spark, base, root=root).collect()
    snap = Sources.from_snapshots(spark, base, root)
    df = revenue.revenue_branch(snap, DEFAULT_PERIOD)
    plan = _plan(df)
    assert "GreaterThanOrEqual(date_created" in plan
    ok, msg = same_rows(df.collect(), jobs.revenue_branch(spark, base).collect())
    assert ok, msg
    names = central_staff_names(snap)
    flagship = ratios.cost_revenue_ratio_branch(Payroll(snap, DEFAULT_PERIOD), names, names)
    ok, msg = same_rows(flagship.collect(), jobs.cost_revenue_ratio_branch(spark, base).collect())
    assert ok, msg


def test_period_keyed_plans_push_the_covering_range(spark, root):
    base = data_dir()
    jobs.source_snapshot_refresh(spark, base, root=root).collect()
    snap = Sources.from_snapshots(spark, base, root)
    names = central_staff_names(snap)
    plan = _plan(ratios.cost_revenue_ratio_branch(Payroll(snap, DEFAULT_PERIOD), names, names))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "date_created" in line]
    assert len(pushed) >= 2, plan


def test_the_roster_grid_is_never_broadcast(spark):
    payroll = Payroll(Sources(spark, data_dir()), Periods([Period.month(2024, m) for m in (3, 4)]))
    by_name = ratios.cost_revenue_ratio_by_period(payroll, [], [], "ho_va_ten")
    for report in (payroll.keyed_matched, payroll.unpaid_attendance_hours(), by_name):
        joins = re.findall(r"\) (\w+Join)\b.*\nLeft keys \[\d+\]: (.*)", _plan(report))
        assert {kind for kind, keys in joins if "shift#" in keys} == {"SortMergeJoin"}, joins


def test_state_lookup_reads_only_touched_buckets(spark, root):
    from pyspark.sql import functions as F

    from tallyspark.sources.schemas import LESSON_DETAILS
    from tallyspark.sources.store import Segments
    from tallyspark.streaming.upserts import BUCKET, bucket_of, in_buckets, touched_buckets, with_bucket

    rows = spark.read.schema(LESSON_DETAILS).parquet(f"{data_dir()}/lesson_details.parquet") \
        .withColumn(BUCKET, bucket_of(F.col("id"), 64))
    seg = Segments(spark, f"{root}/state")
    seg.commit({"current": rows}, 1, True, {"current": [BUCKET]})
    batch = rows.where(F.col("id") < 10000100).select(BUCKET, "id")
    buckets = touched_buckets(batch)
    assert 0 < len(buckets) < 64
    plan = _plan(in_buckets(seg.read("current", with_bucket(LESSON_DETAILS)), buckets)
                 .join(batch, [BUCKET, "id"], "left_semi"))
    assert any(line.startswith("PartitionFilters") and (" IN (" in line or " INSET " in line)
               for line in plan.splitlines()), plan
