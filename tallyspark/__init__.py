"""Spark-native payroll-cost and recognised-revenue reporting for a teaching centre.

The package turns raw exports of an operational database (attendance check-ins,
lesson details, contracts, classes, staff, students, status events) and two
hand-kept sheets (pay records, weekly rosters) into payroll cost, recognised
revenue and cost-to-revenue ratios per branch and per teacher, for any period.

Layout:
    sources/    fixed schemas, table readers, current-version selection, sheet loading
    functions/  Column -> Column helpers (calendar, clock classes, rounding, text)
    operators/  reusable DataFrame operators (latest row per key, strict grouping, ...)
    plans/      the business reports, composed from the operators
    streaming/  Structured Streaming jobs that keep current tables and aggregates
    jobs        one entry point per report: (spark, base_dir, **parameters)
"""

from tallyspark.params import Period

__all__ = ["Period"]
