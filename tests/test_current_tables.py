"""Reports over the refreshed current tables."""

from tallyspark import jobs
from tests.helpers import data_dir, same_rows


def test_snapshot_revenue_stays_until_the_next_refresh(spark, tmp_path):
    base, root = str(tmp_path / "exports"), str(tmp_path / "tables")
    for name in ("staff", "classes", "students", "contracts", "class_schedules", "attendance", "lesson_details", "student_statuses"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    first = jobs.revenue_branch_current_snapshot(spark, base, root=root).collect()
    ok, msg = same_rows(first, jobs.revenue_branch(spark, base).collect())
    assert ok and first, msg
    spark.read.parquet(f"{data_dir('sf0.001')}/lesson_details.parquet").selectExpr(
        "id + 1000000000 AS id", "* EXCEPT (id)").write.mode("append").parquet(f"{base}/lesson_details.parquet")
    ok, msg = same_rows(jobs.revenue_branch_current_snapshot(spark, base, root=root).collect(), first)
    assert ok, msg
    jobs.source_snapshot_refresh(spark, base, root=root).collect()
    doubled = {r.lop_cn: r.revenue for r in jobs.revenue_branch_current_snapshot(spark, base, root=root).collect()}
    assert all(abs(doubled[r.lop_cn] - 2 * r.revenue) < 1e-3 for r in first)
