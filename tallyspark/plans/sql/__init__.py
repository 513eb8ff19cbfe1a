"""Reference SQL of the reports, for DuckDB over the same tables.

Each ``<report>.sql`` states what one report returns, independently of the
Spark plan; tests compare the two.  ``common_rows.sql`` defines the shared
CTEs (current versions, typed pay sheet, roster grid, matched hours) and is
placed in front of every report's SQL.  ``$start``, ``$end``, ``$branch``,
``$as_of`` and ``$lag_days`` are filled in by :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from tallyspark.params import DEFAULT_BRANCH, DEFAULT_LAG_DAYS, DEFAULT_PERIOD, Period

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common_rows")


def reference_sql(name: str, period: Period = DEFAULT_PERIOD, branch: int = DEFAULT_BRANCH,
                  as_of=None, lag_days: int = DEFAULT_LAG_DAYS) -> str:
    body = (_HERE / f"{name}.sql").read_text()
    common = (_HERE / "common_rows.sql").read_text()
    text = common.rstrip().rstrip(",") + ",\n" + body
    return Template(text).substitute(
        start=period.start.isoformat(), end=period.end.isoformat(), branch=int(branch),
        as_of=(as_of or period.end).isoformat(), lag_days=int(lag_days))
