"""Calendar and clock classes of timestamps, as used for pay and revenue.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.params import Period

# Start of each teaching shift, minutes after midnight: 06:30, 10:30, 13:30, 15:30, 18:00, 19:30.
SHIFT_STARTS = ((1, 6 * 60 + 30), (2, 10 * 60 + 30), (3, 13 * 60 + 30),
                (4, 15 * 60 + 30), (5, 18 * 60), (6, 19 * 60 + 30))
# Day part: 06:00 up to (not including) 18:00 is day, the rest evening.
DAY_FROM, DAY_UNTIL = 6 * 60, 18 * 60
DAY_LABEL, EVENING_LABEL = "Sáng", "Tối"
WEEKEND_LABEL, WEEKDAYS_LABEL = "weekend", "weekdays"
# Shifts 1-4 are day shifts, 5-6 evening shifts.
LAST_DAY_SHIFT = 4

# A Sunday, used to count Sundays in closed form.
_SUNDAY = dt.date(1970, 1, 4)


def midnight(day: dt.date) -> Column:
    """Midnight of a date as a wall-clock timestamp (no time zone involved)."""
    return F.lit(day).cast("timestamp_ntz")


def in_period(ts: Column, start: dt.date, end: dt.date, whole_days: bool = False) -> Column:
    """start 00:00 <= ts <= end 00:00, or < end + 1 day with whole_days."""
    if whole_days:
        return (ts >= midnight(start)) & (ts < midnight(end + dt.timedelta(days=1)))
    return (ts >= midnight(start)) & (ts <= midnight(end))


def during(ts: Column, period: Period) -> Column:
    """Whether a timestamp lies in the period, by the period's own rule for its end day."""
    return in_period(ts, period.start, period.end, period.whole_days)


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def weekday(ts: Column) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(ts)


def shift_of(ts: Column) -> Column:
    """Teaching shift 1..6 from the clock time; null before the first shift."""
    m = minute_of_day(ts)
    expr = None
    for shift, start in reversed(SHIFT_STARTS):
        cond = m >= start
        expr = F.when(cond, F.lit(shift)) if expr is None else expr.when(cond, F.lit(shift))
    return expr


def day_part_of(ts: Column) -> Column:
    m = minute_of_day(ts)
    return F.when(m.isNull(), F.lit(None).cast("string")) \
        .when((m >= DAY_FROM) & (m < DAY_UNTIL), F.lit(DAY_LABEL)).otherwise(F.lit(EVENING_LABEL))


def day_part_of_shift(shift: Column) -> Column:
    return F.when(shift.isNull(), F.lit(None).cast("string")) \
        .when(shift <= LAST_DAY_SHIFT, F.lit(DAY_LABEL)).otherwise(F.lit(EVENING_LABEL))


def weekend_label(weekday_col: Column) -> Column:
    return F.when(weekday_col.isNull(), F.lit(None).cast("string")) \
        .when(weekday_col >= 5, F.lit(WEEKEND_LABEL)).otherwise(F.lit(WEEKDAYS_LABEL))


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def workdays(a: Column, b: Column) -> Column:
    """Days from a to b inclusive that are not Sundays; 0 when b < a."""
    sunday = F.lit(_SUNDAY)
    total = F.datediff(b, a) + 1
    sundays = F.floor(F.datediff(b, sunday) / 7) - F.floor((F.datediff(a, sunday) - 1) / 7)
    return F.when(b < a, F.lit(0)).otherwise(total - sundays)


def workdays_between(a: dt.date, b: dt.date) -> int:
    """The same count for literal dates."""
    if b < a:
        return 0
    total = (b - a).days + 1
    sundays = ((b - _SUNDAY).days // 7) - (((a - _SUNDAY).days - 1) // 7)
    return total - sundays
