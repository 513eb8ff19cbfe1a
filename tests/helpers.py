"""Shared test helpers: data folder, DuckDB views, row-set comparison."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os

import duckdb

PROJECT_TABLES = ("staff", "classes", "students", "contracts", "class_schedules", "attendance",
                  "lesson_details", "student_statuses", "pay_records", "rosters")


def data_dir(size: str = "sf0.01") -> str:
    """Folder of one data size under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def plan_text(df) -> str:
    """The formatted physical plan."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4) + 0.0
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-3)
    if isinstance(a, (dt.datetime, dt.date)) or isinstance(b, (dt.datetime, dt.date)):
        return a == b
    return a == b


def same_rows(left, right) -> tuple[bool, str]:
    """Compare two row collections as multisets, floats with a small tolerance."""
    a, b = normalise(left), normalise(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            return False, f"first difference: {ra} vs {rb}"
    return True, ""
