"""Report parameters: the period, the branch and the name lists of central staff."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Branch codes the centre reports on, in code order.
KNOWN_BRANCHES = (1, 2, 3, 5)

# Names of these branches on charts.
BRANCH_NAMES = {1: "Hoa Cúc", 2: "Gò Dầu", 3: "Lê Quang Định", 5: "Lê Hồng Phong"}

# Fixed shares of the central department's salary per branch code (sum 1.00).
CENTRAL_SHARES = ((1, 0.26), (2, 0.26), (3, 0.18), (5, 0.30))

# Status codes.
CONTRACT_ACTIVE = 1
CONTRACT_CLOSED = 5
STUDENT_STATUS_TRANSFER = 7
RUNNING_CLASS_STATUSES = (2, 4)
TEST_STUDENT_ID = 737

# Share of a transferred amount kept as a fee.
TRANSFER_FEE_RATE = 0.1

# Work modes on the pay sheet.
MODE_FULLTIME = "Fulltime"
MODE_PARTTIME = "Partime"
MODE_HOURLY_ONLY = "Ngoài giờ"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class Period:
    """A reporting period of whole dates, start <= end.

    By default the end bound is compared as midnight of the end day, so that a
    timestamp later on the end day falls outside (the centre's established
    counting).  ``whole_days=True`` counts the end day in full.
    """

    start: dt.date
    end: dt.date
    whole_days: bool = False

    def __post_init__(self):
        object.__setattr__(self, "start", _as_date(self.start))
        object.__setattr__(self, "end", _as_date(self.end))
        if self.start > self.end:
            raise ValueError(f"period start {self.start} is after its end {self.end}")

    @classmethod
    def month(cls, year: int, month: int, whole_days: bool = False) -> "Period":
        first = dt.date(year, month, 1)
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return cls(first, nxt - dt.timedelta(days=1), whole_days)

    def months(self) -> list["Period"]:
        """The calendar months touched by the period, each clipped to the period."""
        out = []
        y, m = self.start.year, self.start.month
        while (y, m) <= (self.end.year, self.end.month):
            whole = Period.month(y, m)
            out.append(Period(max(whole.start, self.start), min(whole.end, self.end), self.whole_days))
            y, m = y + (m == 12), m % 12 + 1
        return out


# Defaults used when a report is run without explicit parameters.
DEFAULT_PERIOD = Period(dt.date(2024, 5, 1), dt.date(2024, 5, 31))
DEFAULT_BRANCH = 1
DEFAULT_LAG_DAYS = 7
FACT_SPAN = Period(dt.date(2022, 1, 1), dt.date(2024, 12, 31))
MONTHLY_REVENUE_SINCE = dt.date(2023, 1, 1)
