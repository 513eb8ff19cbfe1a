"""Rounding, ratios and number text, with the conventions of the reports.

* Rounding is half to even on the binary value, computed as rint(x * 10^n) / 10^n.
* A ratio with a zero denominator is null ("no ratio"), not an error.
* Number text rounds half to even on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int = 0) -> Column:
    if digits == 0:
        return F.rint(c)
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ratio(a: Column, b: Column) -> Column:
    """a / b, null when b is 0 or null."""
    return F.try_divide(a, b)


def percent(a: Column, b: Column, digits: int | None = 2) -> Column:
    """a / b x 100, rounded half to even; null when b is 0."""
    pct = ratio(a, b) * F.lit(100.0)
    return pct if digits is None else round_half_even(pct, digits)


def sum_or_zero(c: Column) -> Column:
    """Sum that gives 0 for no rows or only nulls."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def exact(c: Column) -> Column:
    """Money or hours as a decimal with six places, whose sums do not depend on the order of the rows.

    Null and numbers beyond twelve digits before the point become null.
    """
    return c.try_cast("decimal(18,6)")


def exact_sum(c: Column | str) -> Column:
    """The sum of :func:`exact` values, given back as a double."""
    return F.sum(c).cast("double")


def thousands_text(c: Column) -> Column:
    """Whole units with commas between groups of three digits ('1,234,568')."""
    return F.format_number(c, 0)


def percent_text(c: Column) -> Column:
    """Two decimals, no thousands separator, then '%' ('12.50%'); null stays null."""
    return F.concat(F.regexp_replace(F.format_number(c, 2), ",", ""), F.lit("%"))
