"""Approximate distinct counts: same groups as the exact count, each within 5 %."""

import pytest

from tallyspark import jobs
from tests.helpers import data_dir, duck

CURRENT = """
  con AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ketoan_id ORDER BY updated_at DESC) rn
                                      FROM contracts) WHERE rn = 1),
  les AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) rn
                                      FROM lesson_details) WHERE rn = 1)"""


def _close(got: dict, exact: dict):
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_active_students_estimate(spark, size):
    base = data_dir(size)
    exact = dict(duck(base).execute(f"""WITH {CURRENT}
        SELECT c.ketoan_coso, count(DISTINCT c.hv_id) FROM con c
        JOIN students s ON s.hv_id = c.hv_id AND s.deleted_at IS NULL AND s.hv_id <> 737
        WHERE c.deleted_at IS NULL AND c.ketoan_active = 1 AND c.ketoan_coso IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.ketoan_coso: r.total_students for r in jobs.approx_active_students_branch(spark, base).collect()}
    _close(got, exact)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_students_taught_estimate(spark, size):
    base = data_dir(size)
    exact = {(a, b): n for a, b, n in duck(base).execute(f"""WITH {CURRENT}
        SELECT k.lop_cn, CAST(date_trunc('month', l.date_created) AS DATE), count(DISTINCT c.hv_id)
        FROM les l JOIN classes k ON k.lop_id = l.lop_id JOIN con c ON c.ketoan_id = l.ketoan_id
        WHERE k.lop_cn IS NOT NULL GROUP BY 1, 2""").fetchall()}
    got = {(r.lop_cn, r.month): r.students for r in jobs.approx_students_taught_month(spark, base).collect()}
    _close(got, exact)
