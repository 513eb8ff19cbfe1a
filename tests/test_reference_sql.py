"""Every report against its DuckDB reference SQL, on the regular and the odd data."""

import inspect

import pytest

from tallyspark import jobs
from tallyspark.plans.sql import available, reference_sql
from tests.helpers import data_dir, duck, same_rows


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_report_matches_reference(spark, root, name, size):
    base = data_dir(size)
    expected = duck(base).execute(reference_sql(name)).fetchall()
    job = getattr(jobs, name)
    extra = {"root": root} if "root" in inspect.signature(job).parameters else {}
    got = job(spark, base, **extra).collect()
    ok, msg = same_rows(got, expected)
    assert ok, msg
