"""Streams fed in several arrival files, newest versions first, give the batch answer."""

import os

import duckdb
from tallyspark.streaming import jobs as streams
from tests.helpers import PROJECT_TABLES, data_dir, duck, same_rows

CURRENT = """SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) rn
             FROM lesson_details) WHERE rn = 1"""


def _landing(root: str) -> str:
    """Copy sf0.001 with lesson_details split into arrival files, latest versions arriving first."""
    base, out = data_dir("sf0.001"), os.path.join(root, "landing")
    os.makedirs(os.path.join(out, "lesson_details.parquet"))
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        if name != "lesson_details":
            con.execute(f"COPY (SELECT * FROM '{base}/{name}.parquet') TO '{out}/{name}.parquet' (FORMAT parquet)")
    ranked = f"""SELECT *, ntile(4) OVER (ORDER BY updated_at DESC, id) AS part
                 FROM '{base}/lesson_details.parquet'"""
    for part in (1, 2, 3, 4):
        con.execute(f"""COPY (SELECT * EXCLUDE (part) FROM ({ranked}) WHERE part = {part})
                        TO '{out}/lesson_details.parquet/part-{part}.parquet' (FORMAT parquet)""")
    return out


def test_corrections_across_batches(spark, root):
    landing = _landing(root)
    con = duck(data_dir("sf0.001"))
    merged = streams.lesson_details_merge(spark, landing, root, max_files_per_trigger=1, compact_every=3)
    ok, msg = same_rows(merged.collect(), con.execute(CURRENT).fetchall())
    assert ok, msg
    revenue = streams.stream_revenue_branch_day(spark, landing, root, max_files_per_trigger=1, compact_every=3)
    ok, msg = same_rows(revenue.collect(), con.execute(f"""
        SELECT c.lop_cn, CAST(l.date_created AS DATE), sum(coalesce(l.price, 0)), count(*)
        FROM ({CURRENT}) l JOIN classes c ON c.lop_id = l.lop_id WHERE c.lop_cn IS NOT NULL
        GROUP BY ALL""").fetchall())
    assert ok, msg
    monitor = streams.stream_late_lesson_monitor(spark, landing, root, max_files_per_trigger=1, compact_every=3)
    ok, msg = same_rows(monitor.collect(), con.execute("""
        WITH v AS (SELECT DISTINCT ON (id, updated_at) * FROM lesson_details),
             f AS (SELECT id, min(updated_at) AS first FROM v GROUP BY id)
        SELECT CAST(v.created_at AS DATE), count(*),
               count(*) FILTER (WHERE v.created_at > v.date_created + INTERVAL 7 DAY),
               count(*) FILTER (WHERE v.updated_at <> f.first)
        FROM v JOIN f USING (id) GROUP BY ALL""").fetchall())
    assert ok, msg
